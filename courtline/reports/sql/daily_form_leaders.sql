WITH known AS (
    SELECT player_id, game_date,
           sum(points) OVER (career ROWS 9 PRECEDING) AS s1,
           count(*) OVER (career ROWS 9 PRECEDING) AS n1,
           sum(points) OVER career AS s2,
           count(*) OVER career AS n2
    FROM $appearances
    WHERE points IS NOT NULL
    WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id, stat_id)
    QUALIFY lead(game_date) OVER career IS DISTINCT FROM game_date
),
gaps AS (SELECT *, (s1 * n2 - s2 * n1) / (n1 * n2) AS diff FROM known)
SELECT game_date,
       CASE WHEN diff > 0 THEN 'hot' ELSE 'cold' END AS list_name,
       (row_number() OVER (PARTITION BY game_date, diff > 0 ORDER BY abs(diff) DESC, player_id))::INT AS place,
       player_id, s1 / n1 AS rolling_10_avg, s2 / n2 AS avg_to_date, diff
FROM gaps
WHERE diff <> 0
QUALIFY place <= 10
