SELECT game_id, game_date, season,
       unnest([true, false]) AS at_home,
       unnest([home_team_id, away_team_id]) AS team_id,
       unnest([away_team_id, home_team_id]) AS opponent_id,
       unnest([home_score, away_score]) AS scored,
       unnest([away_score, home_score]) AS allowed
FROM games
WHERE home_team_id <> away_team_id AND home_score IS NOT NULL AND away_score IS NOT NULL
