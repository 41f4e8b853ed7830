-- Whose scoring suffers most on the second of two consecutive days?
--
-- Only a day's first appearance can be a back-to-back or rested, so each player is reduced to one
-- row per day first. The calendar then bounds the window, however many rows a player has. Names
-- are joined only after the sorts, and games are never broadcast, which both keeps tasks small.
WITH game_days AS (
    SELECT /*+ SHUFFLE_HASH(g) */ s.player_id, g.game_date, min_by(s.points, struct(s.game_id, s.stat_id)) AS points
    FROM player_game_stats s
    JOIN games g USING (game_id)
    GROUP BY ALL
),
spaced AS (
    SELECT player_id, points,
           date_sub(game_date, 1) = lag(game_date) OVER (PARTITION BY player_id ORDER BY game_date) AS is_tired
    FROM game_days
),
tallies AS (
    SELECT /*+ MERGE(players) */ player_name,
           count_if(is_tired) AS back_to_back_games,
           sum(if(is_tired, points, NULL))::DECIMAL(19, 0) AS tired_points,
           sum(if(NOT is_tired, points, NULL))::DECIMAL(19, 0) AS rested_points,
           nullif(count(if(is_tired, points, NULL)), 0) AS tired_scored,
           nullif(count(if(NOT is_tired, points, NULL)), 0) AS rested_scored
    FROM spaced
    JOIN players USING (player_id)
    GROUP BY player_name
),
leaders AS (
    SELECT *,
           (tired_points * rested_scored - rested_points * tired_scored)::DOUBLE
               / (tired_scored::DOUBLE * rested_scored) AS gap
    FROM tallies
    WHERE back_to_back_games >= 10
    ORDER BY gap NULLS LAST, player_name
    LIMIT 10
)
SELECT row_number() OVER (ORDER BY gap NULLS LAST, player_name) AS place,
       player_name,
       back_to_back_games,
       round(tired_points / tired_scored, 1)::DOUBLE AS avg_points_back_to_back,
       round(rested_points / rested_scored, 1)::DOUBLE AS avg_points_with_rest
FROM leaders
ORDER BY place;
