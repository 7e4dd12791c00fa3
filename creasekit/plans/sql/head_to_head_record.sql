-- @include current
SELECT least(info.teams[1], info.teams[2]) AS team_1, greatest(info.teams[1], info.teams[2]) AS team_2,
       count(*) AS matches,
       count(*) FILTER (WHERE info.outcome.winner = least(info.teams[1], info.teams[2])) AS team_1_wins,
       count(*) FILTER (WHERE info.outcome.winner = greatest(info.teams[1], info.teams[2])) AS team_2_wins,
       count(*) FILTER (WHERE info.outcome.winner IS NULL) AS no_decision
FROM cur WHERE info.teams[1] <> info.teams[2] GROUP BY ALL
