-- @include star
SELECT team_name, batter, sum(runs) AS runs FROM deliveries WHERE match_id = 1
GROUP BY team_name, batter
