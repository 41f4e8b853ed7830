SELECT grouping(season, player_position, side)::INT AS rollup_code, season, player_position, side,
       count(*) AS appearances, count(DISTINCT player_id) AS player_count,
       avg(points) AS avg_points, avg(minutes_played) AS avg_minutes
FROM (
    SELECT *, CASE team_id WHEN home_team_id THEN 'home' WHEN away_team_id THEN 'away' ELSE 'neither' END AS side
    FROM $appearances
)
GROUP BY CUBE (season, player_position, side)
HAVING count(*) > 0
