WITH runs AS (
    SELECT player_id, team_id, game_date,
           row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id, team_id) AS turn,
           turn - row_number() OVER (PARTITION BY player_id, team_id ORDER BY game_date, game_id) AS run
    FROM $first_played_lines
    JOIN (SELECT * FROM $typed_listings QUALIFY src_seq = min(src_seq) OVER (PARTITION BY game_id, team_id))
        USING (game_id, team_id)
    WHERE game_date IS NOT NULL
)
SELECT player_id, row_number() OVER career AS stint_number, team_id,
       min(game_date) AS first_date, max(game_date) AS last_date, count(*) AS games_played,
       lead(min(game_date)) OVER career AS next_start
FROM runs
GROUP BY player_id, team_id, run
WINDOW career AS (PARTITION BY player_id ORDER BY min(turn))
