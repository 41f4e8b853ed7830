SELECT a.stat_id, a.player_id, a.game_date, a.opponent_id, count(r.allowed) AS opponent_games,
       CASE WHEN count(r.allowed) >= 3 THEN avg(r.allowed) END AS opponent_allowed_avg
FROM $appearances a
LEFT JOIN $result_sides r ON r.team_id = a.opponent_id AND r.game_date < a.game_date
GROUP BY ALL
