SELECT w.stg_file_name, w.stg_file_row_number, w.meta.revision AS revision, w.stg_modified_ts,
       w.stg_file_hashkey, c.versions, c.copies
FROM (SELECT * FROM match_docs
      QUALIFY row_number() OVER (PARTITION BY stg_file_name, stg_file_row_number
                                 ORDER BY meta.revision DESC NULLS LAST, stg_modified_ts DESC NULLS LAST,
                                          stg_file_hashkey DESC NULLS LAST) = 1) w
JOIN (SELECT stg_file_name, stg_file_row_number, count(DISTINCT stg_file_hashkey) AS versions,
             count(*) AS copies
      FROM match_docs GROUP BY stg_file_name, stg_file_row_number) c
  USING (stg_file_name, stg_file_row_number)
