WITH lines AS (
    SELECT game_id, team_id, player_id, game_date, points
    FROM $first_played_lines
    JOIN (SELECT * FROM $typed_listings QUALIFY src_seq = min(src_seq) OVER (PARTITION BY game_id, team_id))
        USING (game_id, team_id)
    WHERE game_date IS NOT NULL
),
members AS (SELECT team_id, player_id, min(game_date) AS joined, max(game_date) AS gone FROM lines GROUP BY ALL),
paired AS (
    SELECT own.*, mate.player_id AS teammate_id, also.player_id IS NOT NULL AS together
    FROM lines own
    JOIN members mate
        ON mate.team_id = own.team_id AND mate.player_id <> own.player_id AND own.game_date BETWEEN joined AND gone
    LEFT JOIN lines also ON (also.game_id, also.team_id, also.player_id) = (own.game_id, own.team_id, mate.player_id)
)
SELECT team_id, player_id, teammate_id,
       count(*) FILTER (together) AS games_with, count(*) FILTER (NOT together) AS games_without,
       avg(points) FILTER (together) AS avg_points_with, avg(points) FILTER (NOT together) AS avg_points_without,
       avg_points_without - avg_points_with AS diff
FROM paired
GROUP BY team_id, player_id, teammate_id
HAVING games_with >= 3 AND games_without >= 3
