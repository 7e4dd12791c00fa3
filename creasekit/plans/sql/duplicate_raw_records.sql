SELECT stg_file_name, stg_file_row_number, stg_file_hashkey, stg_modified_ts, count(*) AS copies
FROM match_docs
GROUP BY meta, info, innings, stg_file_name, stg_file_row_number, stg_file_hashkey, stg_modified_ts
HAVING count(*) > 1
