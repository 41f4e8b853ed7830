WITH stats AS (
    SELECT player_id, game_number,
           unnest(['points', 'rebounds', 'assists']) AS stat_name, unnest([points, rebounds, assists]) AS amount
    FROM $appearance_history
),
graded AS (
    SELECT *, amount > avg(amount) OVER before_game AS is_over
    FROM stats
    WINDOW before_game AS (PARTITION BY player_id, stat_name ORDER BY game_number ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
    QUALIFY amount IS NOT NULL AND count(amount) OVER before_game >= 3
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY player_id, stat_name ORDER BY game_number) AS turn FROM graded),
streaks AS (
    SELECT *, turn - max(CASE WHEN is_over THEN 0 ELSE turn END) OVER (PARTITION BY player_id, stat_name ORDER BY turn) AS streak
    FROM numbered
)
SELECT player_id, stat_name, count(*) AS graded, count(*) FILTER (is_over) AS overs, avg(is_over::INT) AS hit_rate,
       max(streak) AS longest_streak, arg_max(streak, turn) AS current_streak
FROM streaks
GROUP BY ALL
