SELECT player_id,
       (row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC, game_id DESC, team_id DESC))::INT AS log_number,
       game_id, game_date, matchup,
       try_cast(pts AS INT) AS points, try_cast(reb AS INT) AS rebounds, try_cast(ast AS INT) AS assists
FROM $current_listed_lines
WHERE game_date IS NOT NULL
QUALIFY log_number <= 5
