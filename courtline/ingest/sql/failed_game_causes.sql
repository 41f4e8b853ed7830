WITH failed AS (SELECT game_id FROM $validated_games WHERE reason <> 'row_count'),
listed AS (
    SELECT t.*, raw.game_date AS date_text
    FROM $typed_listings t
    JOIN game_feed raw USING (src_seq)
    WHERE is_current AND t.game_id IN (SELECT game_id FROM failed)
),
homes AS (SELECT * FROM listed WHERE is_home QUALIFY src_seq = min(src_seq) OVER (PARTITION BY game_id)),
aways AS (SELECT * FROM listed WHERE is_away QUALIFY src_seq = min(src_seq) OVER (PARTITION BY game_id)),
sides AS (SELECT * FROM homes UNION SELECT * FROM aways),
played AS (SELECT * FROM $typed_player_lines SEMI JOIN failed USING (game_id) WHERE mins IS NOT NULL),
naming_a_team AS (
    SELECT game_id, 'game_feed' AS feed_name, src_seq, team_id FROM sides
    UNION SELECT game_id, 'player_line_feed', src_seq, team_id FROM played
    UNION SELECT game_id, 'team_line_feed', src_seq, team_id FROM team_line_feed SEMI JOIN failed USING (game_id)
)
SELECT game_id, feed_name, src_seq, 'team_id' AS column_name, if(team_id IS NULL, 'missing', 'unknown') AS problem,
       team_id::VARCHAR AS bad_value
FROM naming_a_team ANTI JOIN teams USING (team_id)
UNION SELECT game_id, 'game_feed', src_seq, 'pts', 'missing', NULL FROM sides WHERE score IS NULL
UNION SELECT game_id, 'game_feed', src_seq, 'game_date', if(date_text IS NULL, 'missing', 'malformed'), date_text
      FROM homes WHERE game_date IS NULL
UNION SELECT game_id, 'player_line_feed', src_seq, 'player_id', 'missing', NULL FROM played WHERE player_id IS NULL
UNION SELECT game_id, 'player_line_feed', src_seq, 'player_name', 'missing', NULL FROM played WHERE player_name IS NULL
UNION SELECT game_id, 'player_line_feed', src_seq, 'mins', 'malformed', mins FROM played WHERE mins_form = 'malformed'
UNION SELECT game_id, 'game_feed', NULL, NULL, 'no_home', NULL FROM failed ANTI JOIN homes USING (game_id)
UNION SELECT game_id, 'game_feed', NULL, NULL, 'no_away', NULL FROM failed ANTI JOIN aways USING (game_id)
UNION SELECT game_id, 'player_line_feed', NULL, NULL, 'no_rows', NULL FROM failed ANTI JOIN player_line_feed USING (game_id)
UNION SELECT game_id, 'team_line_feed', NULL, NULL, 'no_rows', NULL FROM failed ANTI JOIN team_line_feed USING (game_id)
