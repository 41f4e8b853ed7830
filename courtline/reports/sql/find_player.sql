SELECT player_id, player_name, player_id = min(player_id) OVER () AS is_first
FROM players
WHERE regexp_matches(player_name, '^tavrin|ić', 'i')
