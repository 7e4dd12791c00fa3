-- @include current
SELECT season, team_name AS team,
       CASE WHEN over <= 5 THEN 'powerplay' WHEN over <= 14 THEN 'middle' WHEN over >= 15 THEN 'death' END AS phase,
       sum(total) AS runs, count(*) FILTER (WHERE NOT is_wide AND NOT is_noball) AS legal_balls,
       CASE WHEN count(*) FILTER (WHERE NOT is_wide AND NOT is_noball) > 0
            THEN 6.0 * sum(total) / count(*) FILTER (WHERE NOT is_wide AND NOT is_noball) END AS run_rate
FROM cballs WHERE innings_no <= 2 GROUP BY ALL
