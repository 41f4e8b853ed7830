SELECT 'hot_cold_players' AS query_name, place, player_name, rolling_10_avg AS first_avg, season_avg AS second_avg
FROM $hot_cold_players
UNION ALL
SELECT 'home_away_splits', place, player_name, avg_points_home, avg_points_away FROM $home_away_splits
UNION ALL
SELECT 'rest_days_effect', place, player_name, avg_points_back_to_back, avg_points_with_rest FROM $rest_days_effect
