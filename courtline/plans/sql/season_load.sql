WITH stored AS MATERIALIZED $rows_after_load,
counts AS (
    SELECT table_name, count(*) FILTER (NOT is_new) AS kept, count(*) FILTER (is_new) AS added,
           count(stored.table_name) AS total, coalesce(sum(points), 0)::BIGINT AS points
    FROM (
        SELECT unnest(['teams', 'players', 'games', 'player_game_stats', 'team_game_stats', 'loaded', 'failed', 'skipped'])
            AS table_name
    )
    LEFT JOIN stored USING (table_name)
    GROUP BY table_name
)
SELECT table_name, unnest(['before', 'added', 'after']) AS measure, unnest([kept, added, total]) AS amount
FROM counts
WHERE table_name NOT IN ('loaded', 'failed', 'skipped')
UNION ALL SELECT 'games', table_name, total FROM counts WHERE table_name IN ('loaded', 'failed', 'skipped')
UNION ALL SELECT table_name, 'points', points FROM counts WHERE table_name LIKE '%stats'
UNION ALL SELECT 'teams', 'offered', count(*) FROM team_feed
UNION ALL SELECT 'players', 'offered', count(*) FROM roster_feed WHERE season = '2023-24'
