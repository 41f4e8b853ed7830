SELECT player_id, count(*) FILTER (is_home) AS home_games, count(*) FILTER (NOT is_home) AS away_games,
       avg(points) FILTER (is_home) AS avg_points_home, avg(points) FILTER (NOT is_home) AS avg_points_away,
       count(*) FILTER (l.team_id IS DISTINCT FROM p.team_id) AS other_team_games
FROM $current_listed_lines l
LEFT JOIN players p USING (player_id)
WHERE is_home OR is_away
GROUP BY ALL
