-- @include current
SELECT season, batter, sum(runs) AS runs, count(*) FILTER (WHERE NOT is_wide) AS balls,
       count(*) FILTER (WHERE runs = 4) AS fours, count(*) FILTER (WHERE runs = 6) AS sixes,
       count(DISTINCT (stg_file_name, stg_file_row_number, innings_no)) AS innings
FROM cballs GROUP BY season, batter
