numbered AS (
  SELECT row_number() OVER (ORDER BY TRY_CAST(info.dates[1] AS DATE) ASC NULLS LAST,
           info.event.match_number ASC NULLS LAST, stg_file_name ASC NULLS LAST,
           stg_file_row_number ASC NULLS LAST, stg_modified_ts ASC NULLS LAST,
           stg_file_hashkey ASC NULLS LAST) AS match_number, *
  FROM match_docs
),
base AS (
  SELECT match_number, info.match_type AS match_type,
         info.event.match_number AS season_match_number, info.season AS season,
         info.team_type AS team_type, info.overs AS overs,
         CASE WHEN info.city IN ('', 'null') THEN NULL ELSE info.city END AS city0,
         split_part(info.venue, ',', 1) AS venue0,
         array_to_string(info.officials.match_referees, ',') AS match_referee,
         coalesce(array_to_string(info.officials.tv_umpires, ','), 'NA') AS tv_umpire,
         info.officials.umpires[1] AS umpire1, info.officials.umpires[2] AS umpire2,
         TRY_CAST(info.dates[1] AS DATE) AS date, info.gender AS gender,
         info.teams[1] AS first_team, info.teams[2] AS second_team,
         CASE WHEN info.outcome.winner IS NOT NULL THEN 'Result Declared'
              WHEN info.outcome.result = 'tie' THEN 'Tie'
              WHEN info.outcome.result = 'no result' THEN 'No Result'
              ELSE info.outcome.result END AS match_result,
         coalesce(info.outcome.winner, 'NA') AS winner, info.toss.winner AS toss_winner,
         upper(substr(info.toss.decision, 1, 1)) || lower(substr(info.toss.decision, 2)) AS toss_decision,
         stg_file_name, stg_file_row_number, stg_file_hashkey, stg_modified_ts
  FROM numbered
),
aliased AS (
  SELECT b.*,
         coalesce((SELECT r.new_value FROM venue_rules r WHERE r.rule_kind = 'venue_alias'
                   AND r.match_venue = b.venue0 ORDER BY r.rule_id LIMIT 1), b.venue0) AS venue1,
         coalesce((SELECT r.new_value FROM venue_rules r WHERE r.rule_kind = 'city_alias'
                   AND r.match_city = b.city0 ORDER BY r.rule_id LIMIT 1), b.city0) AS city1
  FROM base b
),
trimmed AS (SELECT a.*, trim(venue1) AS venue, trim(city1) AS city2 FROM aliased a),
repaired AS (
  SELECT t.*,
         coalesce((SELECT r.new_value FROM venue_rules r WHERE r.rule_kind = 'city_for_venue'
                   AND r.match_venue = t.venue AND (r.match_city IS NULL OR r.match_city = t.city2)
                   ORDER BY r.rule_id DESC LIMIT 1), t.city2) AS city
  FROM trimmed t
),
stages AS (
  SELECT match_number,
         CASE WHEN season IN ('2007/08', '2009')
              THEN ['SemiFinal_1', 'SemiFinal_2', 'Final'][rk]
              ELSE ['Qualifier_1', 'Eliminator', 'Qualifier_2', 'Final'][rk] END AS stage
  FROM (SELECT match_number, season,
               rank() OVER (PARTITION BY season ORDER BY match_number) AS rk
        FROM repaired WHERE season_match_number IS NULL)
),
cmd AS (
  SELECT r.match_number, match_type, season_match_number, coalesce(s.stage, 'NA') AS play_offs,
         season, team_type, overs, city, venue, match_referee, tv_umpire, umpire1, umpire2, date,
         gender, first_team, second_team, match_result, winner, toss_winner, toss_decision,
         stg_file_name, stg_file_row_number, stg_file_hashkey, stg_modified_ts
  FROM repaired r LEFT JOIN stages s ON r.match_number = s.match_number
),
roster_teams AS (
  SELECT n.match_number, TRY_CAST(substr(n.info.season, 1, 4) AS INTEGER) AS season,
         e.key AS team, e.value AS players,
         n.stg_file_name, n.stg_file_row_number, n.stg_file_hashkey, n.stg_modified_ts
  FROM numbered n, unnest(map_entries(n.info.players)) AS t(e)
),
rosters AS (
  SELECT row_number() OVER (ORDER BY match_number, team, pos) AS id, match_number, season, team,
         player_name, stg_file_name, stg_file_row_number, stg_file_hashkey, stg_modified_ts
  FROM (SELECT rt.*, u.player_name, u.pos
        FROM roster_teams rt, unnest(rt.players) WITH ORDINALITY AS u(player_name, pos))
),
balls AS (
  SELECT n.match_number AS match_id, TRY_CAST(substr(n.info.season, 1, 4) AS INTEGER) AS season,
         n.info.season AS season_label, n.info.teams[1] AS first_team, n.info.teams[2] AS second_team,
         i.inn.team AS team_name, i.ipos AS innings_no, o.opos AS over_pos, o.ov.over AS over,
         d.bpos AS ball_no, d.d.bowler AS bowler, d.d.batter AS batter, d.d.non_striker AS non_striker,
         d.d.runs.batter AS runs, d.d.runs.extras AS extras, d.d.runs.total AS total,
         d.d.extras AS extras_map, d.d.wickets AS wickets,
         n.stg_file_name, n.stg_file_row_number, n.stg_file_hashkey, n.stg_modified_ts
  FROM numbered n,
       unnest(n.innings) WITH ORDINALITY AS i(inn, ipos),
       unnest(i.inn.overs) WITH ORDINALITY AS o(ov, opos),
       unnest(o.ov.deliveries) WITH ORDINALITY AS d(d, bpos)
),
fanned AS (
  SELECT b.*, x.e.key AS extra_type, x.e.value AS extra_runs, w.w.player_out AS player_out,
         w.w.kind AS player_out_kind, w.w.fielders AS player_out_fielders, w.wpos
  FROM balls b,
       unnest(CASE WHEN b.extras_map IS NULL OR cardinality(b.extras_map) = 0 THEN [NULL]
                   ELSE list_sort(map_entries(b.extras_map)) END) AS x(e),
       unnest(CASE WHEN b.wickets IS NULL OR len(b.wickets) = 0 THEN [NULL] ELSE b.wickets END)
         WITH ORDINALITY AS w(w, wpos)
),
deliveries AS (
  SELECT row_number() OVER (ORDER BY match_id, innings_no, over_pos, ball_no,
                                     extra_type ASC NULLS FIRST, wpos) AS delivery_id, *
  FROM fanned
),
d_team0 AS (
  SELECT row_number() OVER (ORDER BY team_name) AS team_id, team_name
  FROM (SELECT DISTINCT team_name FROM (SELECT first_team AS team_name FROM cmd
                                        UNION ALL SELECT second_team FROM cmd)
        WHERE team_name IS NOT NULL)
),
d_team AS (
  SELECT * FROM d_team0
  UNION ALL
  SELECT (SELECT coalesce(max(team_id), 0) + 1 FROM d_team0), 'NA'
  WHERE NOT EXISTS (SELECT 1 FROM d_team0 WHERE team_name = 'NA')
),
d_season AS (SELECT row_number() OVER (ORDER BY season) AS season_id, season
             FROM (SELECT DISTINCT season FROM cmd WHERE season IS NOT NULL)),
d_referee AS (SELECT row_number() OVER (ORDER BY referee) AS referee_id, referee
              FROM (SELECT DISTINCT match_referee AS referee FROM cmd WHERE match_referee IS NOT NULL)),
d_tv AS (SELECT row_number() OVER (ORDER BY tv_umpire) AS tv_umpire_id, tv_umpire
         FROM (SELECT DISTINCT tv_umpire FROM cmd)),
d_umpire AS (SELECT row_number() OVER (ORDER BY umpire) AS umpire_id, umpire
             FROM (SELECT DISTINCT umpire FROM (SELECT umpire1 AS umpire FROM cmd
                                                UNION ALL SELECT umpire2 FROM cmd)
                   WHERE umpire IS NOT NULL)),
d_venue AS (SELECT row_number() OVER (ORDER BY venue_name, city NULLS LAST) AS venue_id, venue_name, city
            FROM (SELECT DISTINCT venue AS venue_name, city FROM cmd WHERE venue IS NOT NULL)),
d_type AS (SELECT row_number() OVER (ORDER BY match_type) AS match_type_id, match_type
           FROM (SELECT DISTINCT match_type FROM cmd WHERE match_type IS NOT NULL)),
d_playoff AS (SELECT row_number() OVER (ORDER BY play_offs) AS play_off_id, play_offs
              FROM (SELECT DISTINCT play_offs FROM cmd)),
d_player AS (SELECT row_number() OVER (ORDER BY player_name, team_name, season_name) AS player_id,
                    player_name, team_name, season_name
             FROM (SELECT DISTINCT player_name, team AS team_name,
                          CAST(season AS VARCHAR) AS season_name FROM rosters)),
d_date AS (
  SELECT datediff('day', lo, CAST(d AS DATE)) + 1 AS date_id, CAST(d AS DATE) AS full_dt
  FROM (SELECT min(date) AS lo, max(date) AS hi FROM cmd),
       unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS g(d)
),
partials AS (
  SELECT match_id, team_name, max(over) AS p_over, count(*) AS p_rows, sum(extras) AS p_extras,
         sum(extra_runs) AS p_extra_runs, count(*) FILTER (WHERE runs IN (4, 5)) AS p_fours,
         count(*) FILTER (WHERE runs >= 6) AS p_sixes, sum(runs) AS p_runs,
         count(*) FILTER (WHERE player_out IS NOT NULL) AS p_wickets
  FROM deliveries GROUP BY match_id, team_name
),
measures AS (
  SELECT p.match_id,
    max(CASE WHEN p.team_name = m.first_team THEN p_over ELSE 0 END) AS overs_played_by_team_a,
    sum(CASE WHEN p.team_name = m.first_team THEN p_rows ELSE 0 END) AS bowls_played_by_team_a,
    sum(CASE WHEN p.team_name = m.first_team THEN p_extras ELSE 0 END) AS extra_bowls_played_by_team_a,
    sum(CASE WHEN p.team_name = m.first_team THEN p_extra_runs ELSE 0 END) AS extra_runs_scored_by_team_a,
    sum(CASE WHEN p.team_name = m.first_team THEN p_fours ELSE 0 END) AS fours_by_team_a,
    sum(CASE WHEN p.team_name = m.first_team THEN p_sixes ELSE 0 END) AS sixes_by_team_a,
    sum(CASE WHEN p.team_name = m.first_team THEN p_runs ELSE 0 END)
      + sum(CASE WHEN p.team_name = m.first_team THEN p_extra_runs ELSE 0 END) AS total_score_by_team_a,
    sum(CASE WHEN p.team_name = m.first_team THEN p_wickets ELSE 0 END) AS wicket_lost_by_team_a,
    max(CASE WHEN p.team_name = m.second_team THEN p_over ELSE 0 END) AS overs_played_by_team_b,
    sum(CASE WHEN p.team_name = m.second_team THEN p_rows ELSE 0 END) AS bowls_played_by_team_b,
    sum(CASE WHEN p.team_name = m.second_team THEN p_extras ELSE 0 END) AS extra_bowls_played_by_team_b,
    sum(CASE WHEN p.team_name = m.second_team THEN p_extra_runs ELSE 0 END) AS extra_runs_scored_by_team_b,
    sum(CASE WHEN p.team_name = m.second_team THEN p_fours ELSE 0 END) AS fours_by_team_b,
    sum(CASE WHEN p.team_name = m.second_team THEN p_sixes ELSE 0 END) AS sixes_by_team_b,
    sum(CASE WHEN p.team_name = m.second_team THEN p_runs ELSE 0 END)
      + sum(CASE WHEN p.team_name = m.second_team THEN p_extra_runs ELSE 0 END) AS total_score_by_team_b,
    sum(CASE WHEN p.team_name = m.second_team THEN p_wickets ELSE 0 END) AS wicket_lost_by_team_b
  FROM partials p JOIN cmd m ON p.match_id = m.match_number
  GROUP BY p.match_id
),
mf AS (
  SELECT m.match_number AS match_id, s.season_id, m.season_match_number AS season_match,
         po.play_off_id, dd.date_id, rf.referee_id, tv.tv_umpire_id, u1.umpire_id AS umpire_id1,
         u2.umpire_id AS umpire_id2, ta.team_id AS team_a_id, tb.team_id AS team_b_id, v.venue_id,
         mt.match_type_id, 20 AS total_overs, 6 AS balls_per_over,
         x.overs_played_by_team_a, x.bowls_played_by_team_a, x.extra_bowls_played_by_team_a,
         x.extra_runs_scored_by_team_a, x.fours_by_team_a, x.sixes_by_team_a,
         x.total_score_by_team_a, x.wicket_lost_by_team_a,
         x.overs_played_by_team_b, x.bowls_played_by_team_b, x.extra_bowls_played_by_team_b,
         x.extra_runs_scored_by_team_b, x.fours_by_team_b, x.sixes_by_team_b,
         x.total_score_by_team_b, x.wicket_lost_by_team_b,
         tw.team_id AS toss_winner_team_id, m.toss_decision, m.match_result, w.team_id AS winner_team_id
  FROM cmd m
  JOIN measures x ON x.match_id = m.match_number
  JOIN d_season s ON s.season = m.season
  JOIN d_playoff po ON po.play_offs = m.play_offs
  JOIN d_date dd ON dd.full_dt = m.date
  JOIN d_referee rf ON rf.referee = m.match_referee
  JOIN d_tv tv ON tv.tv_umpire = m.tv_umpire
  JOIN d_umpire u1 ON u1.umpire = m.umpire1
  JOIN d_umpire u2 ON u2.umpire = m.umpire2
  JOIN d_team ta ON ta.team_name = m.first_team
  JOIN d_team tb ON tb.team_name = m.second_team
  JOIN d_team tw ON tw.team_name = m.toss_winner
  JOIN d_team w ON w.team_name = m.winner
  JOIN d_venue v ON v.venue_name = m.venue AND v.city = m.city
  JOIN d_type mt ON mt.match_type = m.match_type
),
dfact AS (
  SELECT d.delivery_id, d.match_id, t.team_id, pb.player_id AS bowler_id, pt.player_id AS batter_id,
         pn.player_id AS non_striker_id, d.over, d.runs, coalesce(d.extra_runs, 0) AS extra_runs,
         coalesce(d.extra_type, 'None') AS extra_type, coalesce(d.player_out, 'None') AS player_out,
         coalesce(d.player_out_kind, 'None') AS player_out_kind
  FROM deliveries d
  JOIN d_team t ON t.team_name = d.team_name
  JOIN d_player pb ON pb.player_name = d.bowler AND pb.season_name = CAST(d.season AS VARCHAR)
  JOIN d_player pt ON pt.player_name = d.batter AND pt.season_name = CAST(d.season AS VARCHAR)
  JOIN d_player pn ON pn.player_name = d.non_striker AND pn.season_name = CAST(d.season AS VARCHAR)
)
