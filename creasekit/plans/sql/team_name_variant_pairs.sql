-- @include star
SELECT * FROM (
  SELECT a.team_name AS name_1, b.team_name AS name_2,
         CAST(levenshtein(replace(lower(a.team_name), ' ', ''), replace(lower(b.team_name), ' ', '')) AS INTEGER) AS distance
  FROM d_team a JOIN d_team b ON a.team_name < b.team_name
  WHERE a.team_name <> 'NA' AND b.team_name <> 'NA')
WHERE distance <= 2
