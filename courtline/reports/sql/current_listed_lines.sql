SELECT l.*, g.game_date, g.matchup, g.is_home, g.is_away
FROM $first_played_lines l
JOIN (
    SELECT * FROM $typed_listings WHERE is_current QUALIFY src_seq = min(src_seq) OVER (PARTITION BY game_id, team_id)
) g USING (game_id, team_id)
