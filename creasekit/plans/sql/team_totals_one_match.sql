-- @include star
SELECT team_name, sum(runs) + sum(extra_runs) AS total FROM deliveries WHERE match_id = 1
GROUP BY team_name
