SELECT game_id,
       home_score::BIGINT + away_score AS score_total,
       coalesce(t.n, 0) AS team_rows,
       coalesce(p.n, 0) AS player_rows,
       t.total::BIGINT AS team_points,
       p.total::BIGINT AS player_points,
       CASE WHEN t.n IS NULL OR p.n IS NULL THEN 'no_stats'
            WHEN score_total IS NULL THEN 'no_score'
            WHEN t.total IS DISTINCT FROM score_total THEN 'team_mismatch'
            WHEN p.total IS DISTINCT FROM score_total THEN 'player_mismatch'
            ELSE 'ok' END AS status
FROM games
LEFT JOIN (SELECT game_id, count(*) AS n, sum(points) AS total FROM team_game_stats GROUP BY ALL) t USING (game_id)
LEFT JOIN (SELECT game_id, count(*) AS n, sum(points) AS total FROM player_game_stats GROUP BY ALL) p USING (game_id)
