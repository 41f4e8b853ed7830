SELECT *,
       CASE WHEN mins IS NULL THEN 'did_not_play'
            WHEN mins = '' THEN 'blank'
            WHEN regexp_full_match(mins, '[0-9]{1,3}:[0-9]{1,2}') THEN 'clock'
            WHEN regexp_full_match(mins, '[0-9]{1,3}([.][0-9]+)?') THEN 'number'
            ELSE 'malformed' END AS mins_form,
       CASE mins_form
            WHEN 'clock' THEN (split_part(mins, ':', 1)::INT + split_part(mins, ':', 2)::INT / 60)::DECIMAL(6, 2)
            WHEN 'number' THEN mins::DECIMAL(6, 2) END AS minutes_played,
       coalesce(try_cast(pts AS INT), 0) AS points,
       coalesce(try_cast(reb AS INT), 0) AS rebounds,
       coalesce(try_cast(ast AS INT), 0) AS assists,
       coalesce(try_cast(stl AS INT), 0) AS steals,
       coalesce(try_cast(blk AS INT), 0) AS blocks,
       coalesce(try_cast(tov AS INT), 0) AS turnovers,
       coalesce(try_cast(plus_minus AS INT), 0) AS margin
FROM (SELECT DISTINCT ON (src_seq) * FROM player_line_feed)
