WITH newest AS (
    SELECT *
    FROM roster_feed
    WHERE season = '2023-24' AND player_id IS NOT NULL AND player_name IS NOT NULL AND team_id IN (SELECT team_id FROM teams)
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY src_seq DESC) = 1
)
SELECT player_id,
       coalesce(n.player_name, p.player_name) AS player_name,
       coalesce(n.team_id, p.team_id) AS team_id,
       coalesce(n.player_position, p.player_position) AS player_position,
       coalesce(n.height, p.height) AS height,
       p.team_id AS old_team_id,
       CASE WHEN p.player_name IS NULL THEN 'inserted'
            WHEN n.player_name <> p.player_name
              OR coalesce(n.team_id, p.team_id) IS DISTINCT FROM p.team_id
              OR coalesce(n.player_position, p.player_position) IS DISTINCT FROM p.player_position
              OR coalesce(n.height, p.height) IS DISTINCT FROM p.height THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM players p
FULL JOIN newest n USING (player_id)
