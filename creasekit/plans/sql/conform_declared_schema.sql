-- @include star
SELECT 'match_fact' AS table_name, 'overs_played_by_team_a' AS column_name, count(*) FILTER (WHERE "overs_played_by_team_a" NOT BETWEEN 0 AND 99) AS violations FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'overs_played_by_team_b' AS column_name, count(*) FILTER (WHERE "overs_played_by_team_b" NOT BETWEEN 0 AND 99) AS violations FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'fours_by_team_a' AS column_name, count(*) FILTER (WHERE "fours_by_team_a" NOT BETWEEN 0 AND 999) AS violations FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'sixes_by_team_a' AS column_name, count(*) FILTER (WHERE "sixes_by_team_a" NOT BETWEEN 0 AND 999) AS violations FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'fours_by_team_b' AS column_name, count(*) FILTER (WHERE "fours_by_team_b" NOT BETWEEN 0 AND 999) AS violations FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'sixes_by_team_b' AS column_name, count(*) FILTER (WHERE "sixes_by_team_b" NOT BETWEEN 0 AND 999) AS violations FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'wicket_lost_by_team_a' AS column_name, count(*) FILTER (WHERE "wicket_lost_by_team_a" NOT BETWEEN 0 AND 99) AS violations FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'wicket_lost_by_team_b' AS column_name, count(*) FILTER (WHERE "wicket_lost_by_team_b" NOT BETWEEN 0 AND 99) AS violations FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'total_score_by_team_a' AS column_name, count(*) FILTER (WHERE "total_score_by_team_a" NOT BETWEEN 0 AND 999) AS violations FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'extra_bowls_played_by_team_a' AS column_name, count(*) FILTER (WHERE "extra_bowls_played_by_team_a" NOT BETWEEN 0 AND 999) AS violations FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'extra_runs_scored_by_team_a' AS column_name, count(*) FILTER (WHERE "extra_runs_scored_by_team_a" NOT BETWEEN 0 AND 999) AS violations FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'total_score_by_team_b' AS column_name, count(*) FILTER (WHERE "total_score_by_team_b" NOT BETWEEN 0 AND 999) AS violations FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'extra_bowls_played_by_team_b' AS column_name, count(*) FILTER (WHERE "extra_bowls_played_by_team_b" NOT BETWEEN 0 AND 999) AS violations FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'extra_runs_scored_by_team_b' AS column_name, count(*) FILTER (WHERE "extra_runs_scored_by_team_b" NOT BETWEEN 0 AND 999) AS violations FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'toss_decision' AS column_name, count(*) FILTER (WHERE length("toss_decision") > 255) AS violations FROM mf
UNION ALL
SELECT 'delivery_fact' AS table_name, 'over' AS column_name, count(*) FILTER (WHERE "over" NOT BETWEEN 0 AND 99) AS violations FROM dfact
UNION ALL
SELECT 'delivery_fact' AS table_name, 'runs' AS column_name, count(*) FILTER (WHERE "runs" NOT BETWEEN 0 AND 9) AS violations FROM dfact
UNION ALL
SELECT 'delivery_fact' AS table_name, 'extra_runs' AS column_name, count(*) FILTER (WHERE "extra_runs" NOT BETWEEN 0 AND 99) AS violations FROM dfact
UNION ALL
SELECT 'delivery_fact' AS table_name, 'extra_type' AS column_name, count(*) FILTER (WHERE length("extra_type") > 255) AS violations FROM dfact
UNION ALL
SELECT 'delivery_fact' AS table_name, 'player_out_kind' AS column_name, count(*) FILTER (WHERE length("player_out_kind") > 255) AS violations FROM dfact
