SELECT player_name FROM players ORDER BY player_name <> 'Tavrin Okolesh', player_name LIMIT 1
