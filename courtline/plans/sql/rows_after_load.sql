-- One row per stored row after a season load, and one per outcome. Later steps see the grown
-- tables because those hide the stored ones of the same name.
WITH all_teams AS $load_teams,
all_players AS (WITH teams AS (FROM all_teams) FROM $load_rosters)
FROM (
    WITH teams AS (FROM all_teams), players AS (FROM all_players)
    SELECT 'teams' AS table_name, is_new, NULL::VARCHAR AS game_id, NULL::DATE AS game_date, NULL::INT AS points FROM teams
    UNION ALL SELECT 'players', is_new, NULL, NULL, NULL FROM players
    UNION ALL SELECT 'players', true, NULL, NULL, NULL FROM $backfill_players
    UNION ALL SELECT 'games', false, game_id, game_date, NULL FROM games
    UNION ALL SELECT 'games', true, game_id, game_date, NULL FROM $load_games
    UNION ALL SELECT 'player_game_stats', false, game_id, NULL, points FROM player_game_stats
    UNION ALL SELECT 'player_game_stats', true, game_id, NULL, points FROM $load_player_stats
    UNION ALL SELECT 'team_game_stats', false, game_id, NULL, points FROM team_game_stats
    UNION ALL SELECT 'team_game_stats', true, game_id, NULL, points FROM $load_team_stats
    UNION ALL SELECT status, NULL, NULL, NULL, NULL FROM $game_load_outcomes
)
