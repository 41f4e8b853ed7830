WITH first_lines AS (
    SELECT * FROM team_game_stats QUALIFY stat_id = min(stat_id) OVER (PARTITION BY game_id, team_id)
),
aged AS (
    SELECT *, row_number() OVER (PARTITION BY season, team_id ORDER BY game_date DESC, game_id DESC) <= 10 AS lately
    FROM first_lines
    JOIN games USING (game_id)
    WHERE team_id IS NOT NULL AND season IS NOT NULL
)
SELECT season, team_id, count(*) AS games_played,
       avg(points) AS avg_points,
       avg(turnovers) AS avg_turnovers,
       avg(field_goal_pct) AS avg_field_goal_pct,
       avg(three_point_pct) AS avg_three_point_pct,
       avg(points) FILTER (lately) AS last_10_points,
       avg(turnovers) FILTER (lately) AS last_10_turnovers,
       avg(field_goal_pct) FILTER (lately) AS last_10_field_goal_pct,
       avg(three_point_pct) FILTER (lately) AS last_10_three_point_pct
FROM aged
GROUP BY ALL
