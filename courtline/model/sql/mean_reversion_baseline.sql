WITH scored AS (
    SELECT target_over = 1 AS is_over,
           unnest(['always_under', 'cold_goes_over']) AS rule_name, unnest([0, round(-hot_cold_diff, 9)]) AS score
    FROM $split_features
    WHERE split_name = 'test'
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY rule_name ORDER BY score) + (count(*) OVER (PARTITION BY rule_name, score) - 1) / 2
                  AS mid_rank
    FROM scored
)
SELECT rule_name,
       count(*) FILTER (NOT is_over AND score <= 0) AS tn, count(*) FILTER (NOT is_over AND score > 0) AS fp,
       count(*) FILTER (is_over AND score <= 0) AS fn, count(*) FILTER (is_over AND score > 0) AS tp,
       (tn + tp) / count(*) AS accuracy,
       (sum(mid_rank) FILTER (is_over) - (fn + tp) * (fn + tp + 1) / 2) / nullif((fn + tp) * (tn + fp), 0) AS auc
FROM ranked
GROUP BY rule_name
