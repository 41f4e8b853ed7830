SELECT *
FROM $typed_player_lines
WHERE mins IS NOT NULL AND player_id IS NOT NULL AND team_id IS NOT NULL
QUALIFY src_seq = min(src_seq) OVER (PARTITION BY game_id, team_id, player_id)
