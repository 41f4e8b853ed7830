SELECT *,
       count(*) OVER (PARTITION BY player_name) AS games_played,
       CASE WHEN gap_top > 2 * gap_bottom THEN 'HOT' WHEN gap_top < -2 * gap_bottom THEN 'COLD' ELSE 'NEUTRAL' END AS status,
       (((20 * abs(gap_top) + gap_bottom) // (2 * gap_bottom))::BIGINT * 0.1)::VARCHAR AS size_text,
       CASE WHEN gap_top < 0 THEN '-' ELSE '+' END || size_text AS diff_text
FROM $appearance_history
QUALIFY row_number() OVER (PARTITION BY player_name ORDER BY game_date DESC, game_id DESC, player_id DESC, stat_id DESC) = 1
