SELECT player_id, opponent_id, count(*) AS games_played, avg(points) AS avg_points, max(points) AS best_points,
       max(game_date) AS last_date, overall_avg, avg(points) - overall_avg AS diff
FROM (SELECT *, avg(points) OVER (PARTITION BY player_id) AS overall_avg FROM $appearances WHERE points IS NOT NULL)
WHERE opponent_id IS NOT NULL
GROUP BY player_id, opponent_id, overall_avg
