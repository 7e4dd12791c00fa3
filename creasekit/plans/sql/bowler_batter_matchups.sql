-- @include current
SELECT bowler, batter, count(*) FILTER (WHERE NOT is_wide) AS balls, sum(runs) AS runs,
       sum(len(list_filter(coalesce(wickets, []), lambda x: x.player_out = batter AND coalesce(x.kind NOT IN
           ('run out', 'retired hurt', 'retired out', 'obstructing the field'), true)))) AS dismissals
FROM cballs GROUP BY bowler, batter
