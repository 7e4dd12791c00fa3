-- @include current
SELECT c.info.season AS season, t.team, count(*) AS played,
       count(*) FILTER (WHERE c.info.outcome.winner = t.team) AS won,
       count(*) FILTER (WHERE c.info.outcome.winner IS NOT NULL AND c.info.outcome.winner <> t.team) AS lost,
       count(*) FILTER (WHERE c.info.outcome.result = 'tie') AS tied,
       count(*) FILTER (WHERE c.info.outcome.winner IS NULL
                        AND coalesce(c.info.outcome.result = 'tie', false) = false) AS no_result
FROM cur c, unnest(list_distinct(c.info.teams)) AS t(team)
GROUP BY ALL
