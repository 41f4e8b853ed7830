SELECT player_name, row_number() OVER (ORDER BY player_name) AS list_number FROM players GROUP BY player_name
