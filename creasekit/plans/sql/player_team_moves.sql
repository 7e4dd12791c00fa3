-- @include star
, sets AS (
  SELECT player_name, season_name, list_sort(list_distinct(list(team_name))) AS to_teams
  FROM d_player GROUP BY player_name, season_name
), h AS (
  SELECT *, lag(season_name) OVER win AS previous_season, lag(to_teams) OVER win AS from_teams
  FROM sets WINDOW win AS (PARTITION BY player_name ORDER BY season_name NULLS LAST)
)
SELECT player_name, season_name, previous_season, from_teams, to_teams
FROM h WHERE previous_season IS NOT NULL AND from_teams <> to_teams
