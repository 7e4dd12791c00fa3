-- @include star
, faced AS (
  SELECT match_id, innings_no, batter, max(team_name) AS team_name, sum(runs) AS runs,
         count(*) FILTER (WHERE NOT coalesce(map_contains(extras_map, 'wides'), false)) AS balls,
         count(*) FILTER (WHERE runs = 4) AS fours, count(*) FILTER (WHERE runs = 6) AS sixes
  FROM balls GROUP BY match_id, innings_no, batter
), outs AS (
  SELECT match_id, innings_no, w.player_out AS batter, max(team_name) AS team_name,
         arg_min(w.kind, (over, ball_no, over_pos, wpos)) AS kind
  FROM balls, unnest(wickets) WITH ORDINALITY AS x(w, wpos)
  WHERE w.player_out IS NOT NULL GROUP BY match_id, innings_no, w.player_out
)
SELECT coalesce(f.match_id, o.match_id) AS match_id, coalesce(f.innings_no, o.innings_no) AS innings_no,
       greatest(f.team_name, o.team_name) AS team_name, coalesce(f.batter, o.batter) AS batter,
       coalesce(f.runs, 0) AS runs, coalesce(f.balls, 0) AS balls, coalesce(f.fours, 0) AS fours,
       coalesce(f.sixes, 0) AS sixes, o.batter IS NOT NULL AS out, o.kind AS dismissal_kind
FROM faced f FULL JOIN outs o
  ON f.match_id = o.match_id AND f.innings_no = o.innings_no AND f.batter = o.batter
