-- @include current
, decided AS (
  SELECT * FROM cur WHERE info.outcome.winner IS NOT NULL OR info.outcome.result = 'tie'
),
counted AS (
  SELECT c.stg_file_name, c.stg_file_row_number, c.info.season AS season, i.ipos AS innings_no, i.inn.team AS team,
         CASE WHEN i.inn.team = c.info.teams[1] THEN c.info.teams[2] ELSE c.info.teams[1] END AS opponent
  FROM decided c, unnest(c.innings) WITH ORDINALITY AS i(inn, ipos)
  WHERE i.ipos <= 2 AND (i.inn.team = c.info.teams[1] OR i.inn.team = c.info.teams[2])
),
played AS (
  SELECT stg_file_name, stg_file_row_number, innings_no, sum(total) AS runs,
         count(*) FILTER (WHERE NOT is_wide AND NOT is_noball) AS balls,
         sum(coalesce(len(list_filter(wickets, lambda w: w.kind IS DISTINCT FROM 'retired hurt')), 0)) AS outs
  FROM cballs GROUP BY ALL
),
innings AS (
  SELECT season, team, opponent, coalesce(runs, 0) AS runs, CASE WHEN outs >= 10 THEN 120 ELSE coalesce(balls, 0) END AS balls
  FROM counted LEFT JOIN played USING (stg_file_name, stg_file_row_number, innings_no)
),
sides AS (
  SELECT season, team, runs AS rf, balls AS bf, 0 AS ra, 0 AS ba FROM innings
  UNION ALL SELECT season, opponent, 0, 0, runs, balls FROM innings
)
SELECT season, team, sum(rf) AS runs_for, sum(bf) AS balls_for, sum(ra) AS runs_against, sum(ba) AS balls_against,
       CASE WHEN sum(bf) > 0 AND sum(ba) > 0 THEN 6.0 * sum(rf) / sum(bf) - 6.0 * sum(ra) / sum(ba) END AS net_run_rate
FROM sides WHERE team IS NOT NULL GROUP BY season, team
