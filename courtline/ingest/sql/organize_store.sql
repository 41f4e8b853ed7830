WITH dated AS (SELECT s.*, season, game_date FROM player_game_stats s LEFT JOIN games USING (game_id))
SELECT 'all' AS lookup_name, * FROM dated
UNION ALL
SELECT 'season', * FROM dated WHERE season = '2023-24'
UNION ALL
SELECT 'player', * FROM dated
WHERE game_date IS NOT NULL AND player_id IN (SELECT player_id FROM players WHERE player_name = $featured_name)
