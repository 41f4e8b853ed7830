SELECT * EXCLUDE (list_order, reason) FROM $validated_games ANTI JOIN games USING (game_id) WHERE reason IS NULL
