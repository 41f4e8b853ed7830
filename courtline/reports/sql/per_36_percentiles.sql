SELECT season, player_id, sum(minutes_played)::DOUBLE AS total_minutes,
       36 * sum(points) / total_minutes AS points_per_36,
       36 * sum(rebounds) / total_minutes AS rebounds_per_36,
       36 * sum(assists) / total_minutes AS assists_per_36,
       cume_dist() OVER (PARTITION BY season ORDER BY sum(points) / (100 * sum(minutes_played))::BIGINT) AS points_percentile
FROM $appearances
WHERE season IS NOT NULL AND minutes_played > 0 AND points IS NOT NULL AND rebounds IS NOT NULL AND assists IS NOT NULL
GROUP BY season, player_id
HAVING sum(minutes_played) >= 100
