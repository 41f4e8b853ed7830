SELECT player_name, games_played,
       (((20 * all_sum + sign(all_sum) * all_count) // (2 * all_count))::BIGINT * 0.1)::VARCHAR AS season_avg_text,
       (((20 * recent_sum + sign(recent_sum) * recent_count) // (2 * recent_count))::BIGINT * 0.1)::VARCHAR
           AS rolling_10_avg_text,
       diff_text,
       player_name || CASE status
           WHEN 'HOT' THEN ' is hot: ' || size_text || ' points over their average in the last 10 games.'
           WHEN 'COLD' THEN ' is cold: ' || size_text || ' points under their average in the last 10 games.'
           ELSE ' is scoring about as usual.'
       END AS headline
FROM $form_by_name
