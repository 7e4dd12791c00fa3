-- @include current
SELECT batter, sum(runs) AS runs, count(*) FILTER (WHERE NOT is_wide) AS balls,
       100.0 * sum(runs) / count(*) FILTER (WHERE NOT is_wide) AS strike_rate
FROM cballs GROUP BY batter HAVING count(*) FILTER (WHERE NOT is_wide) >= 100
