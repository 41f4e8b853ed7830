SELECT game_id, max(game_date) AS game_date, bool_or(is_new) FILTER (table_name = 'games') AS is_new,
       count(*) FILTER (table_name = 'player_game_stats') AS player_rows,
       count(*) FILTER (table_name = 'team_game_stats') AS team_rows,
       coalesce(sum(points) FILTER (table_name = 'player_game_stats'), 0)::BIGINT AS player_points,
       coalesce(sum(points) FILTER (table_name = 'team_game_stats'), 0)::BIGINT AS team_points
FROM $rows_after_load
GROUP BY game_id
HAVING bool_or(table_name = 'games')
