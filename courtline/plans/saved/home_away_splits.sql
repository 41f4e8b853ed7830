-- Which regulars gain most from playing at home? Sides go by each player's stored team.
--
-- The gap is one division of exact whole numbers, so equal gaps tie and fall back on the name.
WITH sided AS (
    SELECT /*+ SHUFFLE_HASH(g) */
           p.player_name, s.points, p.team_id = g.home_team_id AS at_home, p.team_id = g.away_team_id AS on_road
    FROM player_game_stats s
    JOIN games g USING (game_id)
    JOIN players p USING (player_id)
),
tallies AS (
    SELECT player_name,
           count(*) AS total_games,
           count_if(at_home) AS home_games,
           count_if(on_road) AS away_games,
           sum(if(at_home, points, NULL))::DECIMAL(19, 0) AS home_points,
           sum(if(on_road, points, NULL))::DECIMAL(19, 0) AS away_points,
           nullif(count(if(at_home, points, NULL)), 0) AS home_scored,
           nullif(count(if(on_road, points, NULL)), 0) AS away_scored
    FROM sided
    GROUP BY player_name
),
leaders AS (
    SELECT *,
           (home_points * away_scored - away_points * home_scored)::DOUBLE / (home_scored::DOUBLE * away_scored) AS gap
    FROM tallies
    WHERE total_games >= 50
    ORDER BY gap DESC NULLS FIRST, player_name
    LIMIT 10
)
SELECT row_number() OVER (ORDER BY gap DESC NULLS FIRST, player_name) AS place,
       player_name,
       total_games,
       round(home_points / home_scored, 1)::DOUBLE AS avg_points_home,
       round(away_points / away_scored, 1)::DOUBLE AS avg_points_away,
       home_games,
       away_games
FROM leaders
ORDER BY place;
