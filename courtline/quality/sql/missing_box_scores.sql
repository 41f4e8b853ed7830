WITH listed AS (
    SELECT DISTINCT game_id,
           game_id IN (SELECT game_id FROM player_line_feed) AS has_player_lines,
           game_id IN (SELECT game_id FROM team_line_feed) AS has_team_lines
    FROM $typed_listings
    WHERE is_current AND game_id IS NOT NULL
)
SELECT listed.*, count(response_id) OVER (PARTITION BY game_id) AS attempts,
       fetched_at AS last_fetched_at, http_status AS last_http_status
FROM listed
LEFT JOIN box_score_responses USING (game_id)
WHERE NOT (has_player_lines AND has_team_lines)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, response_id DESC) = 1
