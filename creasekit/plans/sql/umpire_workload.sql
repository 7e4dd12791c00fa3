-- @include current
SELECT c.info.season AS season, u.umpire, count(*) AS matches
FROM cur c, unnest(list_distinct(c.info.officials.umpires)) AS u(umpire) GROUP BY ALL
