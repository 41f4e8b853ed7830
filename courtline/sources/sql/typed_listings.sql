SELECT * REPLACE (
           CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND game_date NOT LIKE '0000%'
                THEN try_cast(game_date AS DATE) END AS game_date
       ),
       try_cast(pts AS INT) AS score,
       coalesce(matchup LIKE '%vs_%', false) AS is_home,
       coalesce(matchup LIKE '%@%', false) AS is_away,
       season = '2023-24' AND league_id = '00' AS is_current
FROM game_feed
