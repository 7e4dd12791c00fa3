SELECT stg_file_name, stg_file_row_number, TRY_CAST(info.dates[1] AS DATE) AS match_date,
       stg_modified_ts, CAST(CAST(stg_modified_ts AS DATE) - TRY_CAST(info.dates[1] AS DATE) AS INTEGER) AS lag_days
FROM match_docs
WHERE TRY_CAST(info.dates[1] AS DATE) IS NOT NULL
  AND CAST(stg_modified_ts AS DATE) - TRY_CAST(info.dates[1] AS DATE) > 365
