SELECT split_name, cutoff_date, count(*) AS row_count, sum(target_over)::BIGINT AS over_rows,
       min(game_date) AS first_date, max(game_date) AS last_date
FROM $split_features
GROUP BY ALL
