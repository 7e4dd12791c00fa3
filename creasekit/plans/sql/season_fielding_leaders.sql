-- @include current
SELECT season, player_name,
       count(*) FILTER (WHERE kind IN ('caught', 'caught and bowled')) AS catches,
       count(*) FILTER (WHERE kind = 'stumped') AS stumpings,
       count(*) FILTER (WHERE kind = 'run out') AS run_outs
FROM (SELECT season, w.kind AS kind,
             unnest(list_distinct(CASE WHEN w.kind = 'caught and bowled' THEN [bowler]
                                       WHEN w.kind IN ('caught', 'stumped', 'run out')
                                       THEN [f.name for f in w.fielders] END)) AS player_name
      FROM cballs, unnest(wickets) AS x(w))
WHERE player_name IS NOT NULL
GROUP BY season, player_name
