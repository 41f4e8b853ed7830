WITH shown AS (
    SELECT player_name, player_id, stat_id, game_date, points,
           (20 * recent_sum + sign(recent_sum) * recent_count) // (2 * recent_count) / 10 AS rolling_10_avg,
           (20 * all_sum + sign(all_sum) * all_count) // (2 * all_count) / 10 AS season_avg,
           (20 * gap_top + sign(gap_top) * gap_bottom) // (2 * gap_bottom) / 10 AS diff_from_season_avg
    FROM $appearance_history
    QUALIFY game_date = max(game_date) OVER ()
)
SELECT (row_number() OVER (ORDER BY diff_from_season_avg DESC NULLS FIRST, player_name, player_id, stat_id))::INT AS place,
       * EXCLUDE (player_id, stat_id)
FROM shown
QUALIFY place <= 10
