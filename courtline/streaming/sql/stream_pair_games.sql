WITH sides AS (
    SELECT *
    FROM $typed_listings
    WHERE is_current AND team_id IS NOT NULL AND game_date IS NOT NULL AND score IS NOT NULL AND (is_home OR is_away)
    QUALIFY src_seq = min(src_seq) OVER (PARTITION BY game_id, is_home)
)
SELECT game_id, h.game_date, h.team_id AS home_team_id, a.team_id AS away_team_id,
       h.score AS home_score, a.score AS away_score, greatest(h.fetched_at, a.fetched_at) AS paired_at
FROM sides h
JOIN sides a USING (game_id)
WHERE h.is_home AND NOT a.is_home AND game_id NOT IN (SELECT game_id FROM games)
