WITH tallies AS (
    SELECT player_name,
           count(*) AS total_games,
           count(*) FILTER (team_id = home_team_id) AS home_games,
           count(*) FILTER (team_id = away_team_id) AS away_games,
           sum(points) FILTER (team_id = home_team_id) AS s1,
           count(points) FILTER (team_id = home_team_id) AS n1,
           sum(points) FILTER (team_id = away_team_id) AS s2,
           count(points) FILTER (team_id = away_team_id) AS n2
    FROM $appearances
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY (s1 * n2 - s2 * n1) / (n1 * n2) DESC NULLS FIRST, player_name))::INT AS place,
       player_name,
       total_games,
       (20 * s1 + sign(s1) * n1) // (2 * n1) / 10 AS avg_points_home,
       (20 * s2 + sign(s2) * n2) // (2 * n2) / 10 AS avg_points_away,
       home_games,
       away_games
FROM tallies
WHERE total_games >= 50
QUALIFY place <= 10
