SELECT player_id, player_name, game_id, game_date, home_team_id, away_team_id, team_id, points, minutes_played, stat_id
FROM $appearances
