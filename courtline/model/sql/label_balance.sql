SELECT target_over, count(*) AS label_rows, count(*) / sum(count(*)) OVER () AS label_share,
       (sum(count(*)) OVER ())::BIGINT AS usable_rows, (SELECT count(*) FROM $appearances) AS all_rows
FROM $model_features
GROUP BY target_over
