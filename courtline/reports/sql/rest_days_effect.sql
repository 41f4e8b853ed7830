WITH tallies AS (
    SELECT player_name,
           count(*) FILTER (days_off = 1) AS back_to_back_games,
           sum(points) FILTER (days_off = 1) AS s1,
           count(points) FILTER (days_off = 1) AS n1,
           sum(points) FILTER (days_off > 1) AS s2,
           count(points) FILTER (days_off > 1) AS n2
    FROM $appearance_history
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY (s1 * n2 - s2 * n1) / (n1 * n2) NULLS LAST, player_name))::INT AS place,
       player_name,
       back_to_back_games,
       (20 * s1 + sign(s1) * n1) // (2 * n1) / 10 AS avg_points_back_to_back,
       (20 * s2 + sign(s2) * n2) // (2 * n2) / 10 AS avg_points_with_rest
FROM tallies
WHERE back_to_back_games >= 10
QUALIFY place <= 10
