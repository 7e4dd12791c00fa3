-- @include current
SELECT * FROM (
  SELECT stg_file_name, stg_file_row_number, innings_no, max(team_name) AS team, sum(total) AS total,
         rank() OVER (ORDER BY sum(total) DESC) AS rank
  FROM cballs WHERE innings_no <= 2 GROUP BY stg_file_name, stg_file_row_number, innings_no)
WHERE rank <= 20
