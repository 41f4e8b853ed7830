SELECT stat_id, game_date, points, rolling_10_avg FROM $player_timeline WHERE player_name = $featured_name
