WITH long AS (
    SELECT feature_name, round(value, 9) AS value, split_name, date_trunc('month', game_date)::DATE AS month_start
    FROM (
        UNPIVOT $split_features
        ON rolling_10_avg, season_avg_so_far, is_home, days_rest, is_back_to_back, hot_cold_diff, target_over
        INTO NAME feature_name VALUE value
    )
),
compared AS (
    SELECT feature_name, months.month_start, value, split_name = 'test' AS is_test
    FROM long
    JOIN (SELECT DISTINCT month_start FROM long WHERE split_name = 'test') months
        ON split_name = 'train' OR long.month_start = months.month_start
),
gaps AS (
    SELECT *, count_if(is_test) OVER at_most / count_if(is_test) OVER whole
              - count_if(NOT is_test) OVER at_most / count_if(NOT is_test) OVER whole AS gap
    FROM compared
    WINDOW whole AS (PARTITION BY feature_name, month_start), at_most AS (whole ORDER BY value)
)
SELECT feature_name, month_start, count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS month_rows,
       avg(value) FILTER (NOT is_test) AS train_mean, avg(value) FILTER (is_test) AS month_mean, max(abs(gap)) AS distance
FROM gaps
GROUP BY ALL
