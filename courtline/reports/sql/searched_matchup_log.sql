SELECT * FROM $matchup_log WHERE player_id = (SELECT min(player_id) FROM $find_player)
