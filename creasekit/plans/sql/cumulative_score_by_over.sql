-- @include star
, per_over AS (
  SELECT match_id, innings_no, over, coalesce(sum(total), 0) AS over_runs,
         sum(coalesce(len(wickets), 0)) AS w
  FROM balls GROUP BY match_id, innings_no, over
)
SELECT match_id, innings_no, over, over_runs,
       sum(over_runs) OVER win AS score, sum(w) OVER win AS wickets
FROM per_over
WINDOW win AS (PARTITION BY match_id, innings_no ORDER BY over NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
