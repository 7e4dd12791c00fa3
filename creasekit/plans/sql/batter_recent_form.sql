-- @include current
SELECT stg_file_name, stg_file_row_number, innings_no, batter, match_date, runs,
       row_number() OVER career AS career_innings,
       avg(runs) OVER (PARTITION BY batter
                       ORDER BY match_date NULLS LAST, match_number NULLS LAST,
                                stg_file_name, stg_file_row_number, innings_no
                       ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS form
FROM (SELECT b.stg_file_name, b.stg_file_row_number, b.innings_no, b.batter,
             try_cast(c.info.dates[1] AS date) AS match_date,
             c.info.event.match_number AS match_number,
             coalesce(sum(b.runs), 0) AS runs
      FROM cballs b JOIN cur c USING (stg_file_name, stg_file_row_number)
      WHERE b.batter IS NOT NULL
      GROUP BY ALL)
WINDOW career AS (PARTITION BY batter
                  ORDER BY match_date NULLS LAST, match_number NULLS LAST,
                           stg_file_name, stg_file_row_number, innings_no)
