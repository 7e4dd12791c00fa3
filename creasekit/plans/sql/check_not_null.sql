-- @include star
SELECT 'clean_match_details' AS table_name, 'match_number' AS column_name, count(*) FILTER (WHERE "match_number" IS NULL) AS nulls FROM cmd
UNION ALL
SELECT 'clean_player_rosters' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE "id" IS NULL) AS nulls FROM rosters
UNION ALL
SELECT 'clean_player_rosters' AS table_name, 'match_number' AS column_name, count(*) FILTER (WHERE "match_number" IS NULL) AS nulls FROM rosters
UNION ALL
SELECT 'clean_player_rosters' AS table_name, 'season' AS column_name, count(*) FILTER (WHERE "season" IS NULL) AS nulls FROM rosters
UNION ALL
SELECT 'clean_player_rosters' AS table_name, 'team' AS column_name, count(*) FILTER (WHERE "team" IS NULL) AS nulls FROM rosters
UNION ALL
SELECT 'clean_player_rosters' AS table_name, 'player_name' AS column_name, count(*) FILTER (WHERE "player_name" IS NULL) AS nulls FROM rosters
UNION ALL
SELECT 'clean_deliveries' AS table_name, 'delivery_id' AS column_name, count(*) FILTER (WHERE "delivery_id" IS NULL) AS nulls FROM deliveries
UNION ALL
SELECT 'clean_deliveries' AS table_name, 'match_id' AS column_name, count(*) FILTER (WHERE "match_id" IS NULL) AS nulls FROM deliveries
UNION ALL
SELECT 'clean_deliveries' AS table_name, 'season' AS column_name, count(*) FILTER (WHERE "season" IS NULL) AS nulls FROM deliveries
UNION ALL
SELECT 'clean_deliveries' AS table_name, 'team_name' AS column_name, count(*) FILTER (WHERE "team_name" IS NULL) AS nulls FROM deliveries
UNION ALL
SELECT 'clean_deliveries' AS table_name, 'over' AS column_name, count(*) FILTER (WHERE "over" IS NULL) AS nulls FROM deliveries
UNION ALL
SELECT 'clean_deliveries' AS table_name, 'bowler' AS column_name, count(*) FILTER (WHERE "bowler" IS NULL) AS nulls FROM deliveries
UNION ALL
SELECT 'clean_deliveries' AS table_name, 'batter' AS column_name, count(*) FILTER (WHERE "batter" IS NULL) AS nulls FROM deliveries
UNION ALL
SELECT 'clean_deliveries' AS table_name, 'non_striker' AS column_name, count(*) FILTER (WHERE "non_striker" IS NULL) AS nulls FROM deliveries
UNION ALL
SELECT 'date_dim' AS table_name, 'date_id' AS column_name, count(*) FILTER (WHERE "date_id" IS NULL) AS nulls FROM d_date
UNION ALL
SELECT 'date_dim' AS table_name, 'full_dt' AS column_name, count(*) FILTER (WHERE "full_dt" IS NULL) AS nulls FROM d_date
UNION ALL
SELECT 'referee_dim' AS table_name, 'referee_id' AS column_name, count(*) FILTER (WHERE "referee_id" IS NULL) AS nulls FROM d_referee
UNION ALL
SELECT 'referee_dim' AS table_name, 'referee' AS column_name, count(*) FILTER (WHERE "referee" IS NULL) AS nulls FROM d_referee
UNION ALL
SELECT 'tv_umpire_dim' AS table_name, 'tv_umpire_id' AS column_name, count(*) FILTER (WHERE "tv_umpire_id" IS NULL) AS nulls FROM d_tv
UNION ALL
SELECT 'umpires_dim' AS table_name, 'umpire_id' AS column_name, count(*) FILTER (WHERE "umpire_id" IS NULL) AS nulls FROM d_umpire
UNION ALL
SELECT 'umpires_dim' AS table_name, 'umpire' AS column_name, count(*) FILTER (WHERE "umpire" IS NULL) AS nulls FROM d_umpire
UNION ALL
SELECT 'team_dim' AS table_name, 'team_id' AS column_name, count(*) FILTER (WHERE "team_id" IS NULL) AS nulls FROM d_team
UNION ALL
SELECT 'team_dim' AS table_name, 'team_name' AS column_name, count(*) FILTER (WHERE "team_name" IS NULL) AS nulls FROM d_team
UNION ALL
SELECT 'season_dim' AS table_name, 'season_id' AS column_name, count(*) FILTER (WHERE "season_id" IS NULL) AS nulls FROM d_season
UNION ALL
SELECT 'season_dim' AS table_name, 'season' AS column_name, count(*) FILTER (WHERE "season" IS NULL) AS nulls FROM d_season
UNION ALL
SELECT 'player_dim' AS table_name, 'player_id' AS column_name, count(*) FILTER (WHERE "player_id" IS NULL) AS nulls FROM d_player
UNION ALL
SELECT 'player_dim' AS table_name, 'player_name' AS column_name, count(*) FILTER (WHERE "player_name" IS NULL) AS nulls FROM d_player
UNION ALL
SELECT 'player_dim' AS table_name, 'team_name' AS column_name, count(*) FILTER (WHERE "team_name" IS NULL) AS nulls FROM d_player
UNION ALL
SELECT 'player_dim' AS table_name, 'season_name' AS column_name, count(*) FILTER (WHERE "season_name" IS NULL) AS nulls FROM d_player
UNION ALL
SELECT 'venue_dim' AS table_name, 'venue_id' AS column_name, count(*) FILTER (WHERE "venue_id" IS NULL) AS nulls FROM d_venue
UNION ALL
SELECT 'venue_dim' AS table_name, 'venue_name' AS column_name, count(*) FILTER (WHERE "venue_name" IS NULL) AS nulls FROM d_venue
UNION ALL
SELECT 'venue_dim' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE "city" IS NULL) AS nulls FROM d_venue
UNION ALL
SELECT 'match_type_dim' AS table_name, 'match_type_id' AS column_name, count(*) FILTER (WHERE "match_type_id" IS NULL) AS nulls FROM d_type
UNION ALL
SELECT 'match_type_dim' AS table_name, 'match_type' AS column_name, count(*) FILTER (WHERE "match_type" IS NULL) AS nulls FROM d_type
UNION ALL
SELECT 'play_off_dim' AS table_name, 'play_off_id' AS column_name, count(*) FILTER (WHERE "play_off_id" IS NULL) AS nulls FROM d_playoff
UNION ALL
SELECT 'match_fact' AS table_name, 'match_id' AS column_name, count(*) FILTER (WHERE "match_id" IS NULL) AS nulls FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'season_id' AS column_name, count(*) FILTER (WHERE "season_id" IS NULL) AS nulls FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'play_off_id' AS column_name, count(*) FILTER (WHERE "play_off_id" IS NULL) AS nulls FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'date_id' AS column_name, count(*) FILTER (WHERE "date_id" IS NULL) AS nulls FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'referee_id' AS column_name, count(*) FILTER (WHERE "referee_id" IS NULL) AS nulls FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'tv_umpire_id' AS column_name, count(*) FILTER (WHERE "tv_umpire_id" IS NULL) AS nulls FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'umpire_id1' AS column_name, count(*) FILTER (WHERE "umpire_id1" IS NULL) AS nulls FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'umpire_id2' AS column_name, count(*) FILTER (WHERE "umpire_id2" IS NULL) AS nulls FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'team_a_id' AS column_name, count(*) FILTER (WHERE "team_a_id" IS NULL) AS nulls FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'team_b_id' AS column_name, count(*) FILTER (WHERE "team_b_id" IS NULL) AS nulls FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'venue_id' AS column_name, count(*) FILTER (WHERE "venue_id" IS NULL) AS nulls FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'match_type_id' AS column_name, count(*) FILTER (WHERE "match_type_id" IS NULL) AS nulls FROM mf
UNION ALL
SELECT 'match_fact' AS table_name, 'match_result' AS column_name, count(*) FILTER (WHERE "match_result" IS NULL) AS nulls FROM mf
