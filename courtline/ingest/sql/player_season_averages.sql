SELECT row_number() OVER (ORDER BY player_id, season NULLS FIRST) AS season_id, player_id, season,
       count(*)::INT AS games_played, avg(points) AS avg_points, avg(rebounds) AS avg_rebounds, avg(assists) AS avg_assists
FROM $appearances
GROUP BY player_id, season
