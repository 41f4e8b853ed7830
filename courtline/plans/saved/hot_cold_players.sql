-- Who, of those playing on the latest date, is furthest above their usual scoring?
--
-- Only that date's players are followed. Their appearances are gathered into slices of at most a
-- thousand game ids, and a ten-game mean reaches back only into the last nine points of earlier
-- slices. So a player's window steps through a few numbers per slice. The appearances themselves are
-- needed for the latest date only, and each such slice passes the window in a lane of its own. Means
-- are divided as decimals, which puts exact halves on the right side when they are cut to one place.
--
-- Games are never broadcast: their hash table is dozens of times the size of their files.
WITH appearances AS (
    SELECT /*+ SHUFFLE_HASH(games) */ player_id, player_name, game_date
    FROM player_game_stats
    JOIN games USING (game_id)
    JOIN players USING (player_id)
),
latest_players AS (
    SELECT DISTINCT player_id, player_name, game_date AS latest_date
    FROM appearances
    WHERE game_date = (SELECT max(game_date) FROM appearances)
),
slices AS (
    SELECT player_id, player_name, latest_date, game_date, slice_id,
           sum(points) AS slice_points, count(points) AS slice_scored,
           sort_array(collect_list(struct(game_id, stat_id, points))) AS played
    FROM (
        SELECT /*+ SHUFFLE_HASH(games) */ *, left(game_id, (SELECT max(length(game_id)) - 3 FROM games)) AS slice_id
        FROM player_game_stats
        JOIN (SELECT /*+ REBALANCE */ * FROM latest_players) USING (player_id)
        JOIN games USING (game_id)
    )
    GROUP BY player_id, player_name, latest_date, game_date, slice_id
),
lanes AS (
    SELECT * EXCEPT (played, is_summary),
           slice(played.points, greatest(size(played) - 8, 1), 9) AS last_nine,
           CASE WHEN NOT is_summary THEN slice_id END AS lane,
           CASE WHEN NOT is_summary THEN played END AS played
    FROM slices
    LATERAL VIEW explode(array(TRUE, FALSE)) AS is_summary
    WHERE is_summary OR game_date = latest_date
),
carried AS (
    SELECT *,
           flatten(collect_list(last_nine) OVER earlier) AS run_up,
           sum(slice_points) OVER career AS all_points, nullif(sum(slice_scored) OVER career, 0) AS all_scored
    FROM lanes
    WINDOW career AS (PARTITION BY player_id, lane),
           earlier AS (PARTITION BY player_id, lane ORDER BY game_date, slice_id ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)
),
latest_slices AS (
    SELECT player_id, player_name, game_date, any_value(played, TRUE) AS played,
           any_value(run_up) FILTER (WHERE lane IS NULL) AS run_up,
           any_value(all_points) FILTER (WHERE lane IS NULL) AS all_points,
           any_value(all_scored) FILTER (WHERE lane IS NULL) AS all_scored
    FROM carried
    WHERE game_date = latest_date
    GROUP BY player_id, player_name, game_date, slice_id
),
recent AS (
    SELECT player_name, player_id, game_date, all_points, all_scored, own.stat_id, own.points,
           array_compact(slice(concat(array_repeat(NULL, 9), run_up, played.points), size(run_up) + turn + 1, 10)) AS last_ten,
           aggregate(last_ten, 0L, (total, scored) -> total + scored) AS recent_points,
           nullif(size(last_ten), 0) AS recent_scored
    FROM latest_slices
    LATERAL VIEW posexplode(played) AS turn, own
),
leaders AS (
    SELECT player_name, player_id, stat_id, game_date, points,
           round(recent_points::DECIMAL(19, 0) / recent_scored, 1)::DOUBLE AS rolling_10_avg,
           round(all_points::DECIMAL(19, 0) / all_scored, 1)::DOUBLE AS season_avg,
           round(
               (recent_points * all_scored - all_points * recent_scored)::DECIMAL(19, 0) / (recent_scored * all_scored), 1
           )::DOUBLE AS diff_from_season_avg
    FROM recent
    ORDER BY diff_from_season_avg DESC NULLS FIRST, player_name, player_id, stat_id
    LIMIT 10
)
SELECT row_number() OVER (ORDER BY diff_from_season_avg DESC NULLS FIRST, player_name, player_id, stat_id) AS place,
       * EXCEPT (player_id, stat_id)
FROM leaders
ORDER BY place;
