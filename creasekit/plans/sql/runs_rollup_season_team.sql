-- @include current
SELECT season, team_name AS team,
       CASE grouping(season, team_name) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS level,
       sum(total) AS runs
FROM cballs GROUP BY ROLLUP (season, team_name)
