SELECT file_name, max(modified_ts) AS modified_ts,
       arg_max(file_size, (modified_ts, file_size)) AS file_size,
       count(DISTINCT modified_ts) AS uploads
FROM landing_files GROUP BY file_name
