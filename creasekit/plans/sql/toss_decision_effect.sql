-- @include current
SELECT info.season AS season, lower(info.toss.decision) AS decision, count(*) AS matches,
       count(*) FILTER (WHERE info.outcome.winner = info.toss.winner) AS toss_winner_won,
       count(*) FILTER (WHERE info.outcome.winner = info.toss.winner) / count(*) AS win_share
FROM cur WHERE info.outcome.winner IS NOT NULL GROUP BY ALL
