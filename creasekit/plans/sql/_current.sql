cur AS (
  SELECT * FROM match_docs
  QUALIFY row_number() OVER (PARTITION BY stg_file_name, stg_file_row_number
                             ORDER BY meta.revision DESC NULLS LAST, stg_modified_ts DESC NULLS LAST,
                                      stg_file_hashkey DESC NULLS LAST) = 1
),
cballs AS (
  SELECT c.stg_file_name, c.stg_file_row_number, c.info.season AS season,
         i.inn.team AS team_name, i.ipos AS innings_no, o.ov.over AS over, d.bpos AS ball_no,
         d.d.bowler AS bowler, d.d.batter AS batter, d.d.runs.batter AS runs,
         d.d.runs.total AS total, d.d.extras AS extras_map, d.d.wickets AS wickets,
         coalesce(map_contains(d.d.extras, 'wides'), false) AS is_wide,
         coalesce(map_contains(d.d.extras, 'noballs'), false) AS is_noball,
         coalesce(d.d.extras['wides'], 0) + coalesce(d.d.extras['noballs'], 0) AS wide_nb_runs
  FROM cur c,
       unnest(c.innings) WITH ORDINALITY AS i(inn, ipos),
       unnest(i.inn.overs) WITH ORDINALITY AS o(ov, opos),
       unnest(o.ov.deliveries) WITH ORDINALITY AS d(d, bpos)
)
