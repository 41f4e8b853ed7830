WITH cells AS (
    SELECT 'teams' AS table_name, unnest(['team_id', 'team_name']) AS column_name,
           unnest([team_id::VARCHAR, team_name]) AS cell
    FROM teams
    UNION ALL
    SELECT 'players', unnest(['player_id', 'player_name', 'team_id']),
           unnest([player_id::VARCHAR, player_name, team_id::VARCHAR])
    FROM players
    UNION ALL
    SELECT 'games', unnest(['game_id', 'game_date', 'home_team_id', 'away_team_id']),
           unnest([game_id, game_date::VARCHAR, home_team_id::VARCHAR, away_team_id::VARCHAR])
    FROM games
    UNION ALL
    SELECT 'player_game_stats', unnest(['stat_id', 'game_id', 'player_id']),
           unnest([stat_id::VARCHAR, game_id, player_id::VARCHAR])
    FROM player_game_stats
    UNION ALL
    SELECT 'team_game_stats', unnest(['stat_id', 'game_id', 'team_id']),
           unnest([stat_id::VARCHAR, game_id, team_id::VARCHAR])
    FROM team_game_stats
),
counted AS (SELECT *, count(*) AS copies FROM cells GROUP BY ALL),
checks (table_name, column_name, rule_kind, parent_table, parent_key) AS (
    VALUES ('teams', 'team_id', 'primary_key', NULL, NULL),
           ('teams', 'team_name', 'not_null', NULL, NULL),
           ('players', 'player_id', 'primary_key', NULL, NULL),
           ('players', 'player_name', 'not_null', NULL, NULL),
           ('players', 'team_id', 'foreign_key', 'teams', 'team_id'),
           ('games', 'game_id', 'primary_key', NULL, NULL),
           ('games', 'game_date', 'not_null', NULL, NULL),
           ('games', 'home_team_id', 'foreign_key', 'teams', 'team_id'),
           ('games', 'away_team_id', 'foreign_key', 'teams', 'team_id'),
           ('player_game_stats', 'stat_id', 'primary_key', NULL, NULL),
           ('player_game_stats', 'game_id', 'foreign_key', 'games', 'game_id'),
           ('player_game_stats', 'player_id', 'foreign_key', 'players', 'player_id'),
           ('team_game_stats', 'stat_id', 'primary_key', NULL, NULL),
           ('team_game_stats', 'game_id', 'foreign_key', 'games', 'game_id'),
           ('team_game_stats', 'team_id', 'foreign_key', 'teams', 'team_id')
)
SELECT r.table_name, r.column_name, r.rule_kind,
       coalesce(sum(c.copies) FILTER (CASE r.rule_kind
           WHEN 'primary_key' THEN c.cell IS NULL OR c.copies > 1
           WHEN 'not_null' THEN c.cell IS NULL
           ELSE c.cell IS NOT NULL AND p.cell IS NULL
       END), 0)::BIGINT AS violations,
       coalesce(sum(c.copies), 0)::BIGINT AS table_rows
FROM checks r
LEFT JOIN counted c ON c.table_name = r.table_name AND c.column_name = r.column_name
LEFT JOIN counted p ON p.table_name = r.parent_table AND p.column_name = r.parent_key AND p.cell = c.cell
GROUP BY r.table_name, r.column_name, r.rule_kind
