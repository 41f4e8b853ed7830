SELECT game_id,
       CASE WHEN reason IS NULL THEN 'loaded' WHEN reason = 'row_count' THEN 'skipped' ELSE 'failed' END AS status,
       reason
FROM $validated_games
