-- @include star
SELECT delivery_id, match_id, season, team_name, innings_no, over, ball_no, bowler, batter,
       non_striker, runs, extras, total, extra_type, extra_runs, player_out, player_out_kind,
       player_out_fielders, stg_file_name, stg_file_row_number, stg_file_hashkey, stg_modified_ts
FROM deliveries
