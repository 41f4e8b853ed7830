SELECT season, team_id, team_name,
       count(*) FILTER (scored > allowed) AS wins,
       count(*) FILTER (scored < allowed) AS losses,
       count(*) FILTER (scored = allowed) AS draws,
       count(*) FILTER (scored > allowed AND at_home) AS home_wins,
       sum(scored)::BIGINT AS points_for,
       sum(allowed)::BIGINT AS points_against,
       wins / count(*) AS win_share,
       rank() OVER (PARTITION BY season ORDER BY win_share DESC) AS place
FROM $result_sides
LEFT JOIN teams USING (team_id)
WHERE season IS NOT NULL
GROUP BY season, team_id, team_name
