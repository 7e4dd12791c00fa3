-- @include current
SELECT bowler, count(*) FILTER (WHERE NOT is_wide AND NOT is_noball) AS legal_balls,
       sum(coalesce(runs, 0) + wide_nb_runs) AS runs_conceded,
       6.0 * sum(coalesce(runs, 0) + wide_nb_runs) / count(*) FILTER (WHERE NOT is_wide AND NOT is_noball) AS economy
FROM cballs GROUP BY bowler HAVING count(*) FILTER (WHERE NOT is_wide AND NOT is_noball) >= 120
