-- @include star
, p AS (
  SELECT match_id, innings_no, over, ball_no, over_pos, total,
         least(batter, non_striker) AS b1, greatest(batter, non_striker) AS b2
  FROM balls
), f AS (
  SELECT *, CASE WHEN row_number() OVER win = 1
                   OR (b1, b2) IS DISTINCT FROM lag((b1, b2)) OVER win THEN 1 ELSE 0 END AS new_pair
  FROM p WINDOW win AS (PARTITION BY match_id, innings_no ORDER BY over NULLS LAST, ball_no, over_pos)
), n AS (
  SELECT *, sum(new_pair) OVER (PARTITION BY match_id, innings_no ORDER BY over NULLS LAST, ball_no, over_pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS partnership_no
  FROM f
)
SELECT match_id, innings_no, partnership_no, any_value(b1) AS batter_1, any_value(b2) AS batter_2,
       coalesce(sum(total), 0) AS runs, count(*) AS balls
FROM n GROUP BY match_id, innings_no, partnership_no
