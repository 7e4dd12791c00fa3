-- @include current
SELECT season, bowler,
       sum(len(list_filter(coalesce(wickets, []), lambda x: coalesce(x.kind NOT IN
           ('run out', 'retired hurt', 'retired out', 'obstructing the field'), true)))) AS wickets,
       count(*) FILTER (WHERE NOT is_wide AND NOT is_noball) AS legal_balls,
       sum(coalesce(runs, 0) + wide_nb_runs) AS runs_conceded
FROM cballs GROUP BY season, bowler
