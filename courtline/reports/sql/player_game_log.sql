SELECT row_number() OVER (ORDER BY game_date DESC, game_id DESC, stat_id DESC) AS log_number,
       stat_id, player_id, player_name, game_date, points, rebounds, assists
FROM $appearances
WHERE player_name = $featured_name
