WITH listed AS (SELECT * FROM $typed_listings WHERE is_current AND game_id IS NOT NULL),
homes AS (SELECT * FROM listed WHERE is_home QUALIFY src_seq = min(src_seq) OVER (PARTITION BY game_id)),
aways AS (SELECT * FROM listed WHERE is_away QUALIFY src_seq = min(src_seq) OVER (PARTITION BY game_id)),
spoiled AS (
    SELECT game_id FROM team_line_feed ANTI JOIN teams USING (team_id)
    UNION
    SELECT game_id FROM player_line_feed ANTI JOIN teams USING (team_id) WHERE mins IS NOT NULL
    UNION
    SELECT game_id
    FROM $typed_player_lines
    WHERE mins IS NOT NULL AND (player_id IS NULL OR player_name IS NULL OR mins_form = 'malformed')
)
SELECT game_id, list_order, h.game_date, h.season, h.team_id AS home_team_id, a.team_id AS away_team_id,
       h.score AS home_score, a.score AS away_score,
       CASE WHEN listed_rows <> 2 THEN 'row_count'
            WHEN h.src_seq IS NULL OR a.src_seq IS NULL THEN 'side'
            WHEN h.game_date IS NULL OR h.score IS NULL OR a.score IS NULL THEN 'value'
            WHEN (h.team_id IN (SELECT team_id FROM teams) AND a.team_id IN (SELECT team_id FROM teams)) IS NOT TRUE THEN 'team'
            WHEN game_id NOT IN (SELECT game_id FROM player_line_feed INTERSECT SELECT game_id FROM team_line_feed)
                THEN 'box_score'
            WHEN game_id IN (SELECT game_id FROM spoiled) THEN 'line' END AS reason
FROM (SELECT game_id, count(*) AS listed_rows, min(src_seq) AS list_order FROM listed GROUP BY ALL)
LEFT JOIN homes h USING (game_id)
LEFT JOIN aways a USING (game_id)
