-- @include star
SELECT player_name, team, season, count(DISTINCT match_number) AS matches FROM rosters GROUP BY ALL
