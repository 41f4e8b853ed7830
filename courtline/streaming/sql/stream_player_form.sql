SELECT player_id, game_number AS games_played, game_date AS last_date,
       all_sum / all_count AS season_avg, recent_sum / recent_count AS rolling_10_avg,
       CASE WHEN gap_top > 2 * gap_bottom THEN 'HOT' WHEN gap_top < -2 * gap_bottom THEN 'COLD' ELSE 'NEUTRAL' END AS status
FROM $appearance_history
QUALIFY game_number = count(*) OVER (PARTITION BY player_id)
