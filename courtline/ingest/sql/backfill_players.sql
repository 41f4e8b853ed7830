SELECT player_id, player_name, team_id,
       NULL::VARCHAR AS player_position, NULL::VARCHAR AS height, NULL::INT AS weight, NULL::DATE AS birth_date
FROM player_line_feed
JOIN $validated_games USING (game_id)
ANTI JOIN players USING (player_id)
WHERE reason IS NULL AND mins IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY list_order, src_seq) = 1
