-- @include current
, inns AS (
  SELECT c.stg_file_name, c.stg_file_row_number, c.info.season AS season, c.info.players AS players,
         c.info.outcome.winner AS winner, len(c.innings) AS n_innings, i.pos AS pos, i.inn AS inn
  FROM cur c, unnest(c.innings) WITH ORDINALITY AS i(inn, pos)
),
every_ball AS (
  SELECT i.*, i.inn.team AS team, d.d AS d
  FROM inns i, unnest(i.inn.overs) AS o(ov), unnest(o.ov.deliveries) AS d(d)
),
totals AS (
  SELECT i.stg_file_name, i.stg_file_row_number, i.season, i.winner, i.pos, i.inn.team AS team,
         coalesce((SELECT sum(b.d.runs.total) FROM every_ball b
                   WHERE b.stg_file_name = i.stg_file_name
                     AND b.stg_file_row_number = i.stg_file_row_number AND b.pos = i.pos), 0) AS total
  FROM inns i WHERE i.pos <= 2 AND i.n_innings >= 2
),
cases AS (
  SELECT season, 'ball_total' AS rule, d.runs.total <> d.runs.batter + d.runs.extras AS broken
  FROM every_ball
  UNION ALL
  SELECT season, 'ball_extras', d.runs.extras <> coalesce(list_sum(map_values(d.extras)), 0)
  FROM every_ball
  UNION ALL
  SELECT season, 'batter_listed',
         NOT coalesce(list_contains(players[team], d.batter), false)
  FROM every_ball WHERE d.batter IS NOT NULL AND team IS NOT NULL
  UNION ALL
  SELECT season, 'bowler_listed',
         NOT coalesce(len([e for e in map_entries(players)
                           if e.key <> team AND list_contains(e.value, d.bowler)]) > 0, false)
  FROM every_ball WHERE d.bowler IS NOT NULL AND team IS NOT NULL
  UNION ALL
  SELECT i.season, 'ten_wickets',
         (SELECT count(*) FROM every_ball b, unnest(b.d.wickets) AS x(w)
          WHERE b.stg_file_name = i.stg_file_name AND b.stg_file_row_number = i.stg_file_row_number
            AND b.pos = i.pos AND w.kind IS DISTINCT FROM 'retired hurt') > 10
  FROM inns i WHERE i.inn IS NOT NULL
  UNION ALL
  SELECT season, 'winner_scored_more',
         max(total) FILTER (WHERE team = winner) <= max(total) FILTER (WHERE team IS DISTINCT FROM winner)
  FROM totals WHERE winner IS NOT NULL
  GROUP BY stg_file_name, stg_file_row_number, season
  HAVING count(*) FILTER (WHERE team = winner) = 1
)
SELECT s.season, r.rule, count(c.broken) AS checked, count(*) FILTER (WHERE c.broken) AS failed
FROM (SELECT DISTINCT info.season AS season FROM cur) s
CROSS JOIN (SELECT unnest(['ball_total', 'ball_extras', 'batter_listed', 'bowler_listed',
                           'ten_wickets', 'winner_scored_more']) AS rule) r
LEFT JOIN cases c ON c.season IS NOT DISTINCT FROM s.season AND c.rule = r.rule
GROUP BY s.season, r.rule
