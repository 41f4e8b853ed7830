SELECT least(days_off, 7)::INT AS days_rest, count(*) AS appearances, count(DISTINCT player_id) AS player_count,
       avg(points) AS avg_points,
       avg(points - all_sum / all_count) AS avg_excess,
       stddev_samp(points - all_sum / all_count) AS sd_excess
FROM $appearance_history
WHERE days_off IS NOT NULL AND points IS NOT NULL
GROUP BY ALL
