WITH classified AS (
    SELECT player_id, game_number, game_date, gap_top / gap_bottom AS diff,
           CASE WHEN gap_top > 0 THEN 'HOT' ELSE 'COLD' END AS status
    FROM $appearance_history
    WHERE abs(gap_top) > 2 * gap_bottom
),
runs AS (SELECT *, game_number - row_number() OVER (PARTITION BY player_id, status ORDER BY game_number) AS run FROM classified)
SELECT player_id,
       row_number() OVER (PARTITION BY player_id ORDER BY min(game_number)) AS spell_number,
       status, min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS games_played,
       arg_max(diff, abs(diff)) AS peak_diff
FROM runs
GROUP BY player_id, status, run
