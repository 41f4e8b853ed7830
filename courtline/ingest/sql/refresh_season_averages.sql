SELECT player_id, season,
       (count(*) FILTER (game_date < DATE '2023-11-01'))::INT AS games_before,
       count(*)::INT AS games_played,
       avg(points) AS avg_points, avg(rebounds) AS avg_rebounds, avg(assists) AS avg_assists,
       CASE games_before WHEN 0 THEN 'inserted' WHEN games_played THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM $appearances
GROUP BY player_id, season
