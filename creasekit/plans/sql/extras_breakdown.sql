-- @include current
SELECT season, e.key AS extra_type, count(*) AS balls, sum(e.value) AS runs
FROM cballs, unnest(map_entries(extras_map)) AS x(e) GROUP BY ALL
