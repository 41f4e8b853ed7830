-- gap_top / gap_bottom is exactly the recent mean minus the overall mean.
SELECT *,
       recent_sum * all_count - all_sum * recent_count AS gap_top,
       nullif(recent_count * all_count, 0) AS gap_bottom
FROM (
    SELECT *,
           row_number() OVER career AS game_number,
           game_date - lag(game_date) OVER career AS days_off,
           sum(points) OVER (career ROWS 9 PRECEDING) AS recent_sum,
           count(points) OVER (career ROWS 9 PRECEDING) AS recent_count,
           sum(points) OVER (PARTITION BY player_id) AS all_sum,
           count(points) OVER (PARTITION BY player_id) AS all_count
    FROM $appearances
    WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id, stat_id)
)
