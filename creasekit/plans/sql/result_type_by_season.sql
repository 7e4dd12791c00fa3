-- @include current
SELECT info.season AS season,
       CASE WHEN info.outcome.winner IS NOT NULL THEN 'Result Declared'
            WHEN info.outcome.result = 'tie' THEN 'Tie'
            WHEN info.outcome.result = 'no result' THEN 'No Result'
            ELSE info.outcome.result END AS match_result, count(*) AS matches
FROM cur GROUP BY ALL
