-- @include star
SELECT 'clean_player_rosters' AS child, 'match_number' AS child_column, 'clean_match_details' AS parent, (SELECT count(*) FROM rosters c WHERE c."match_number" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cmd p WHERE p."match_number" = c."match_number")) AS orphans
UNION ALL
SELECT 'clean_deliveries' AS child, 'match_id' AS child_column, 'clean_match_details' AS parent, (SELECT count(*) FROM deliveries c WHERE c."match_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cmd p WHERE p."match_number" = c."match_id")) AS orphans
UNION ALL
SELECT 'match_fact' AS child, 'season_id' AS child_column, 'season_dim' AS parent, (SELECT count(*) FROM mf c WHERE c."season_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_season p WHERE p."season_id" = c."season_id")) AS orphans
UNION ALL
SELECT 'match_fact' AS child, 'play_off_id' AS child_column, 'play_off_dim' AS parent, (SELECT count(*) FROM mf c WHERE c."play_off_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_playoff p WHERE p."play_off_id" = c."play_off_id")) AS orphans
UNION ALL
SELECT 'match_fact' AS child, 'date_id' AS child_column, 'date_dim' AS parent, (SELECT count(*) FROM mf c WHERE c."date_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_date p WHERE p."date_id" = c."date_id")) AS orphans
UNION ALL
SELECT 'match_fact' AS child, 'referee_id' AS child_column, 'referee_dim' AS parent, (SELECT count(*) FROM mf c WHERE c."referee_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_referee p WHERE p."referee_id" = c."referee_id")) AS orphans
UNION ALL
SELECT 'match_fact' AS child, 'tv_umpire_id' AS child_column, 'tv_umpire_dim' AS parent, (SELECT count(*) FROM mf c WHERE c."tv_umpire_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_tv p WHERE p."tv_umpire_id" = c."tv_umpire_id")) AS orphans
UNION ALL
SELECT 'match_fact' AS child, 'umpire_id1' AS child_column, 'umpires_dim' AS parent, (SELECT count(*) FROM mf c WHERE c."umpire_id1" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_umpire p WHERE p."umpire_id" = c."umpire_id1")) AS orphans
UNION ALL
SELECT 'match_fact' AS child, 'umpire_id2' AS child_column, 'umpires_dim' AS parent, (SELECT count(*) FROM mf c WHERE c."umpire_id2" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_umpire p WHERE p."umpire_id" = c."umpire_id2")) AS orphans
UNION ALL
SELECT 'match_fact' AS child, 'team_a_id' AS child_column, 'team_dim' AS parent, (SELECT count(*) FROM mf c WHERE c."team_a_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_team p WHERE p."team_id" = c."team_a_id")) AS orphans
UNION ALL
SELECT 'match_fact' AS child, 'team_b_id' AS child_column, 'team_dim' AS parent, (SELECT count(*) FROM mf c WHERE c."team_b_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_team p WHERE p."team_id" = c."team_b_id")) AS orphans
UNION ALL
SELECT 'match_fact' AS child, 'venue_id' AS child_column, 'venue_dim' AS parent, (SELECT count(*) FROM mf c WHERE c."venue_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_venue p WHERE p."venue_id" = c."venue_id")) AS orphans
UNION ALL
SELECT 'match_fact' AS child, 'match_type_id' AS child_column, 'match_type_dim' AS parent, (SELECT count(*) FROM mf c WHERE c."match_type_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_type p WHERE p."match_type_id" = c."match_type_id")) AS orphans
UNION ALL
SELECT 'match_fact' AS child, 'toss_winner_team_id' AS child_column, 'team_dim' AS parent, (SELECT count(*) FROM mf c WHERE c."toss_winner_team_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_team p WHERE p."team_id" = c."toss_winner_team_id")) AS orphans
UNION ALL
SELECT 'match_fact' AS child, 'winner_team_id' AS child_column, 'team_dim' AS parent, (SELECT count(*) FROM mf c WHERE c."winner_team_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_team p WHERE p."team_id" = c."winner_team_id")) AS orphans
UNION ALL
SELECT 'delivery_fact' AS child, 'match_id' AS child_column, 'match_fact' AS parent, (SELECT count(*) FROM dfact c WHERE c."match_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mf p WHERE p."match_id" = c."match_id")) AS orphans
UNION ALL
SELECT 'delivery_fact' AS child, 'team_id' AS child_column, 'team_dim' AS parent, (SELECT count(*) FROM dfact c WHERE c."team_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_team p WHERE p."team_id" = c."team_id")) AS orphans
UNION ALL
SELECT 'delivery_fact' AS child, 'bowler_id' AS child_column, 'player_dim' AS parent, (SELECT count(*) FROM dfact c WHERE c."bowler_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_player p WHERE p."player_id" = c."bowler_id")) AS orphans
UNION ALL
SELECT 'delivery_fact' AS child, 'batter_id' AS child_column, 'player_dim' AS parent, (SELECT count(*) FROM dfact c WHERE c."batter_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_player p WHERE p."player_id" = c."batter_id")) AS orphans
UNION ALL
SELECT 'delivery_fact' AS child, 'non_striker_id' AS child_column, 'player_dim' AS parent, (SELECT count(*) FROM dfact c WHERE c."non_striker_id" IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_player p WHERE p."player_id" = c."non_striker_id")) AS orphans
