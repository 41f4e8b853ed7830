SELECT game_id, listed_at, box_score_at,
       CASE WHEN listed_at IS NULL THEN 'unlisted'
            WHEN box_score_at IS NULL THEN 'missing'
            WHEN box_score_at > listed_at + INTERVAL 24 HOURS THEN 'late'
            ELSE 'on_time' END AS status
FROM (SELECT game_id, min(fetched_at) AS listed_at FROM game_feed WHERE game_id IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT game_id, min(fetched_at) AS box_score_at FROM team_line_feed GROUP BY ALL) USING (game_id)
