-- @include star
SELECT 'clean_match_details' AS table_name, CAST("match_number" AS BIGINT) AS key_value, count(*) AS occurrences FROM cmd GROUP BY "match_number" HAVING count(*) > 1
UNION ALL
SELECT 'clean_player_rosters' AS table_name, CAST("id" AS BIGINT) AS key_value, count(*) AS occurrences FROM rosters GROUP BY "id" HAVING count(*) > 1
UNION ALL
SELECT 'clean_deliveries' AS table_name, CAST("delivery_id" AS BIGINT) AS key_value, count(*) AS occurrences FROM deliveries GROUP BY "delivery_id" HAVING count(*) > 1
UNION ALL
SELECT 'date_dim' AS table_name, CAST("date_id" AS BIGINT) AS key_value, count(*) AS occurrences FROM d_date GROUP BY "date_id" HAVING count(*) > 1
UNION ALL
SELECT 'referee_dim' AS table_name, CAST("referee_id" AS BIGINT) AS key_value, count(*) AS occurrences FROM d_referee GROUP BY "referee_id" HAVING count(*) > 1
UNION ALL
SELECT 'tv_umpire_dim' AS table_name, CAST("tv_umpire_id" AS BIGINT) AS key_value, count(*) AS occurrences FROM d_tv GROUP BY "tv_umpire_id" HAVING count(*) > 1
UNION ALL
SELECT 'umpires_dim' AS table_name, CAST("umpire_id" AS BIGINT) AS key_value, count(*) AS occurrences FROM d_umpire GROUP BY "umpire_id" HAVING count(*) > 1
UNION ALL
SELECT 'team_dim' AS table_name, CAST("team_id" AS BIGINT) AS key_value, count(*) AS occurrences FROM d_team GROUP BY "team_id" HAVING count(*) > 1
UNION ALL
SELECT 'season_dim' AS table_name, CAST("season_id" AS BIGINT) AS key_value, count(*) AS occurrences FROM d_season GROUP BY "season_id" HAVING count(*) > 1
UNION ALL
SELECT 'player_dim' AS table_name, CAST("player_id" AS BIGINT) AS key_value, count(*) AS occurrences FROM d_player GROUP BY "player_id" HAVING count(*) > 1
UNION ALL
SELECT 'venue_dim' AS table_name, CAST("venue_id" AS BIGINT) AS key_value, count(*) AS occurrences FROM d_venue GROUP BY "venue_id" HAVING count(*) > 1
UNION ALL
SELECT 'match_type_dim' AS table_name, CAST("match_type_id" AS BIGINT) AS key_value, count(*) AS occurrences FROM d_type GROUP BY "match_type_id" HAVING count(*) > 1
UNION ALL
SELECT 'play_off_dim' AS table_name, CAST("play_off_id" AS BIGINT) AS key_value, count(*) AS occurrences FROM d_playoff GROUP BY "play_off_id" HAVING count(*) > 1
UNION ALL
SELECT 'match_fact' AS table_name, CAST("match_id" AS BIGINT) AS key_value, count(*) AS occurrences FROM mf GROUP BY "match_id" HAVING count(*) > 1
