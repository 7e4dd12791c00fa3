-- @include star
SELECT d.delivery_id, d.match_id, t.team_id, pb.player_id AS bowler_id, pt.player_id AS batter_id,
       pn.player_id AS non_striker_id, d.over, d.runs, coalesce(d.extra_runs, 0) AS extra_runs,
       coalesce(d.extra_type, 'None') AS extra_type, coalesce(d.player_out, 'None') AS player_out,
       coalesce(d.player_out_kind, 'None') AS player_out_kind
FROM deliveries d
JOIN d_team t ON t.team_name = d.team_name
JOIN d_player pb ON pb.player_name = d.bowler AND pb.season_name = CAST(d.season AS VARCHAR)
 AND pb.team_name = CASE WHEN d.team_name = d.first_team THEN d.second_team
                         WHEN d.team_name = d.second_team THEN d.first_team END
JOIN d_player pt ON pt.player_name = d.batter AND pt.season_name = CAST(d.season AS VARCHAR)
 AND pt.team_name = d.team_name
JOIN d_player pn ON pn.player_name = d.non_striker AND pn.season_name = CAST(d.season AS VARCHAR)
 AND pn.team_name = d.team_name
