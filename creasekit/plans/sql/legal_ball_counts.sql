-- @include star
SELECT match_id, team_name, count(*) AS deliveries, count(*) FILTER (WHERE illegal = 0) AS legal_balls,
       sum(n) AS fanned_rows
FROM (SELECT match_id, team_name, innings_no, over, ball_no, count(*) AS n,
             count(*) FILTER (WHERE extra_type IN ('wides', 'noballs')) AS illegal
      FROM deliveries GROUP BY ALL)
GROUP BY match_id, team_name
