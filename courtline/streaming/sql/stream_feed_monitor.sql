SELECT date_trunc('hour', l.fetched_at) AS hour_start, count(*) AS delivered, count(DISTINCT src_seq) AS distinct_lines,
       count(DISTINCT src_seq) FILTER (l.mins IS NULL) AS sat_out,
       count(DISTINCT src_seq) FILTER (mins_form = 'malformed') AS bad_minutes,
       count(DISTINCT src_seq) FILTER (l.mins IS NOT NULL AND try_cast(l.pts AS INT) IS NULL) AS missing_points
FROM player_line_feed l
JOIN $parse_minutes USING (src_seq)
GROUP BY ALL
