SELECT season, game_date, count(*) AS appearances, count(DISTINCT game_id) AS game_count,
       count(DISTINCT player_id) AS player_count, coalesce(sum(points), 0)::BIGINT AS total_points
FROM $appearances
GROUP BY ALL
