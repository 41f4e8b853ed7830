WITH typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(weight, '[0-9]{1,9}') THEN weight::INT END AS pounds,
           CASE WHEN birth_date LIKE '%0000%' THEN NULL
                WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(birth_date AS DATE)
                WHEN regexp_full_match(birth_date, '[A-Za-z]{3} [0-9]{2}, [0-9]{4}')
                    THEN try_strptime(birth_date, '%b %d, %Y')::DATE END AS born
    FROM roster_feed
    WHERE season = '2023-24'
)
SELECT *, false AS is_new FROM players
UNION ALL
SELECT player_id, player_name, team_id, player_position, height, pounds, born, true
FROM typed
WHERE player_id IS NOT NULL AND player_name IS NOT NULL AND team_id IN (SELECT team_id FROM teams)
  AND (weight IS NULL OR pounds IS NOT NULL) AND (coalesce(birth_date, '') = '' OR born IS NOT NULL)
  AND player_id NOT IN (SELECT player_id FROM players)
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY src_seq) = 1
