WITH stats AS (
    SELECT season, player_id, player_name,
           unnest(['points', 'rebounds', 'assists', 'steals', 'blocks', 'turnovers', 'plus_minus']) AS stat_name,
           unnest([points, rebounds, assists, steals, blocks, turnovers, plus_minus]) AS amount
    FROM $appearances
    WHERE season IS NOT NULL
)
SELECT season, stat_name,
       (row_number() OVER (PARTITION BY season, stat_name ORDER BY sum(amount) / count(amount) DESC, player_id))::INT AS place,
       player_id, player_name, count(amount) AS games_played, avg(amount) AS per_game
FROM stats
GROUP BY season, stat_name, player_id, player_name
HAVING count(amount) >= 10
QUALIFY place <= 10
