SELECT *, false AS is_new FROM teams
UNION ALL
SELECT team_id, full_name, abbreviation, NULL, NULL, true
FROM team_feed
WHERE full_name IS NOT NULL AND team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams)
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY src_seq) = 1
