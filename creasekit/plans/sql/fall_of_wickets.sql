-- @include star
, scored AS (
  SELECT *, sum(coalesce(total, 0)) OVER (PARTITION BY match_id, innings_no
            ORDER BY over NULLS LAST, ball_no, over_pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS score
  FROM balls
)
SELECT match_id, innings_no,
       row_number() OVER (PARTITION BY match_id, innings_no
                          ORDER BY over NULLS LAST, ball_no, over_pos, wpos) AS wicket_no,
       score, over, ball_no, w.player_out AS player_out, w.kind AS kind
FROM scored, unnest(wickets) WITH ORDINALITY AS x(w, wpos)
