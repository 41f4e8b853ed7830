-- Places are counted in fifths of a row, which keeps the interpolation in whole numbers.
WITH placed AS (
    SELECT *, 5 * (row_number() OVER (ORDER BY game_date) - 1) AS place, 4 * (count(*) OVER () - 1) AS wanted
    FROM $model_features
),
cutoff AS (
    SELECT max(game_date) FILTER (place <= wanted) AS low, min(game_date) FILTER (place >= wanted) AS high,
           low + ((high - low) * (max(wanted) % 5) // 5)::INT AS cutoff_date
    FROM placed
)
SELECT * EXCLUDE (place, wanted), CASE WHEN game_date <= cutoff_date THEN 'train' ELSE 'test' END AS split_name
FROM (SELECT *, (SELECT cutoff_date FROM cutoff) AS cutoff_date FROM placed)
