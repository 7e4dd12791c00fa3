-- @include current
SELECT season, w.kind AS kind, count(*) AS wickets
FROM cballs, unnest(wickets) AS x(w) GROUP BY ALL
