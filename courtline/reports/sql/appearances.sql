SELECT s.*, p.player_name, p.team_id, p.player_position, g.game_date, g.season, g.home_team_id, g.away_team_id,
       CASE p.team_id WHEN g.home_team_id THEN g.away_team_id WHEN g.away_team_id THEN g.home_team_id END AS opponent_id
FROM player_game_stats s, players p, games g
WHERE p.player_id = s.player_id AND g.game_id = s.game_id
