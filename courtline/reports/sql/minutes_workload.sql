SELECT DISTINCT player_id, game_date,
       coalesce(sum(minutes_played) OVER (PARTITION BY player_id, game_date), 0)::DECIMAL(18, 2) AS minutes_today,
       count(*) OVER one_week AS games_7,
       coalesce(sum(minutes_played) OVER one_week, 0)::DECIMAL(18, 2) AS minutes_7,
       count(*) OVER four_weeks AS games_28,
       coalesce(sum(minutes_played) OVER four_weeks, 0)::DECIMAL(18, 2) AS minutes_28
FROM $appearances
WINDOW one_week AS (PARTITION BY player_id ORDER BY game_date RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
       four_weeks AS (PARTITION BY player_id ORDER BY game_date RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
