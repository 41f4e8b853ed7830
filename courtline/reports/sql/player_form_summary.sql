SELECT player_name, games_played,
       all_sum / all_count AS season_avg,
       recent_sum / recent_count AS rolling_10_avg,
       gap_top / gap_bottom AS diff,
       status, diff_text
FROM $form_by_name
