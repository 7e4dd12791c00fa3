-- @include current
SELECT batter, runs, rk AS rank FROM (
  SELECT batter, sum(runs) AS runs, rank() OVER (ORDER BY sum(runs) DESC) AS rk
  FROM cballs GROUP BY batter) WHERE rk <= 10
