SELECT (SELECT coalesce(max(stat_id), 0) FROM team_game_stats)
           + (src_seq - (SELECT min(src_seq) FROM team_line_feed)) + 1 AS stat_id,
       game_id, team_id,
       try_cast(pts AS INT) AS points, try_cast(reb AS INT) AS rebounds,
       try_cast(ast AS INT) AS assists, try_cast(tov AS INT) AS turnovers,
       try_cast(fg_pct::VARCHAR AS DECIMAL(4, 3)) AS field_goal_pct,
       try_cast(fg3_pct::VARCHAR AS DECIMAL(4, 3)) AS three_point_pct
FROM team_line_feed
ANTI JOIN team_game_stats USING (game_id, team_id)
WHERE game_id IN (SELECT game_id FROM $validated_games WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY src_seq) = 1
