SELECT player_id, player_name,
       regexp_replace(trim(lower(nfc_normalize(player_name)), ' '), ' +', ' ', 'g') AS folded_name,
       count(*) OVER (PARTITION BY folded_name) AS similar_ids,
       count(*) OVER (PARTITION BY player_name) AS exact_ids,
       (SELECT count(*) FROM player_game_stats s WHERE s.player_id = players.player_id) AS stat_rows
FROM players
QUALIFY similar_ids > 1
