-- @include star
, t AS (
  SELECT match_id, innings_no, max(team_name) AS team, coalesce(sum(total), 0) AS total,
         sum(len(list_filter(coalesce(wickets, []), lambda x: coalesce(x.kind <> 'retired hurt', true)))) AS wkts
  FROM balls WHERE innings_no <= 2 GROUP BY match_id, innings_no
)
SELECT * FROM (
  SELECT m.match_number AS match_id, m.winner,
         CASE WHEN m.winner = t1.team THEN 'runs' WHEN m.winner = t2.team THEN 'wickets' END AS margin_type,
         CAST(CASE WHEN m.winner = t1.team THEN t1.total - t2.total
                   WHEN m.winner = t2.team THEN 10 - t2.wkts END AS INTEGER) AS margin
  FROM cmd m
  JOIN t t1 ON t1.match_id = m.match_number AND t1.innings_no = 1
  JOIN t t2 ON t2.match_id = m.match_number AND t2.innings_no = 2
  WHERE m.match_result = 'Result Declared')
WHERE margin_type IS NOT NULL
