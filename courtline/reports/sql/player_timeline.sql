SELECT stat_id, player_id, player_name, game_date, game_number, points, rebounds, assists,
       recent_sum / recent_count AS rolling_10_avg,
       all_sum / all_count AS season_avg
FROM $appearance_history
