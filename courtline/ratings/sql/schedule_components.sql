WITH RECURSIVE links AS (
    SELECT season, unnest([home_team_id, away_team_id]) AS team_id, unnest([away_team_id, home_team_id]) AS other
    FROM games
    WHERE season IS NOT NULL AND home_team_id <> away_team_id
),
reached AS (
    SELECT season, team_id, team_id AS other FROM links
    UNION
    SELECT r.season, r.team_id, l.other
    FROM reached r
    JOIN (SELECT DISTINCT * FROM links) l ON l.season = r.season AND l.team_id = r.other
),
members AS (SELECT season, team_id, min(other) AS group_id FROM reached GROUP BY ALL)
SELECT season, team_id, group_id, count(*) OVER linked AS group_teams, (sum(count(*)) OVER linked // 2)::BIGINT AS group_games
FROM members
JOIN links USING (season, team_id)
GROUP BY season, team_id, group_id
WINDOW linked AS (PARTITION BY season, group_id)
