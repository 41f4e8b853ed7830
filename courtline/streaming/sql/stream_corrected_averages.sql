WITH current_lines AS (
    SELECT *, count(*) OVER same_line > 1 AS refetched
    FROM $typed_player_lines
    WHERE mins IS NOT NULL AND player_id IS NOT NULL AND team_id IS NOT NULL
    WINDOW same_line AS (PARTITION BY game_id, team_id, player_id)
    QUALIFY src_seq = max(src_seq) OVER same_line
)
SELECT player_id, count(*) AS games_played, count(*) FILTER (refetched) AS refetched_games,
       avg(points) AS avg_points, avg(rebounds) AS avg_rebounds, avg(assists) AS avg_assists
FROM current_lines
GROUP BY ALL
