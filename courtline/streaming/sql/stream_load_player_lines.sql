SELECT game_id, team_id, player_id, src_seq, minutes_played, points, rebounds, assists, steals, blocks, turnovers,
       margin AS plus_minus
FROM $typed_player_lines
WHERE mins_form IN ('blank', 'clock', 'number') AND team_id IS NOT NULL AND player_id IS NOT NULL AND player_name IS NOT NULL
QUALIFY src_seq = min(src_seq) OVER (PARTITION BY game_id, team_id, player_id)
