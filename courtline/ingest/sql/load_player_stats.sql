SELECT (SELECT coalesce(max(stat_id), 0) FROM player_game_stats)
           + (src_seq - (SELECT min(src_seq) FROM player_line_feed)) + 1 AS stat_id,
       game_id, team_id, player_id, minutes_played, points, rebounds, assists, steals, blocks, turnovers,
       margin AS plus_minus
FROM $first_played_lines
ANTI JOIN player_game_stats USING (game_id, player_id)
WHERE game_id IN (SELECT game_id FROM $validated_games WHERE reason IS NULL)
