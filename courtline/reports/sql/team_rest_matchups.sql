WITH rested AS (
    SELECT *, game_date - lag(game_date) OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS days_off
    FROM $result_sides
    QUALIFY days_off IS NOT NULL
)
SELECT least(h.days_off, 3)::INT AS home_rest, least(a.days_off, 3)::INT AS away_rest, count(*) AS game_count,
       count(*) FILTER (h.scored > a.scored) AS home_wins, avg((h.scored > a.scored)::INT) AS home_win_share,
       avg(h.scored) AS avg_home_score, avg(a.scored) AS avg_away_score
FROM rested h
JOIN rested a USING (game_id)
WHERE h.at_home AND NOT a.at_home
GROUP BY ALL
