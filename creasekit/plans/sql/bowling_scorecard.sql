-- @include star
SELECT match_id, innings_no, bowler,
       count(*) FILTER (WHERE NOT coalesce(map_contains(extras_map, 'wides'), false)
                        AND NOT coalesce(map_contains(extras_map, 'noballs'), false)) AS legal_balls,
       sum(coalesce(runs, 0) + coalesce(extras_map['wides'], 0) + coalesce(extras_map['noballs'], 0)) AS runs_conceded,
       sum(len(list_filter(coalesce(wickets, []), lambda x: coalesce(x.kind NOT IN
           ('run out', 'retired hurt', 'retired out', 'obstructing the field'), true)))) AS wickets,
       count(*) FILTER (WHERE total = 0) AS dots
FROM balls GROUP BY match_id, innings_no, bowler
