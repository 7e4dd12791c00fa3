SELECT meta.data_version AS data_version, meta.created AS created, meta.revision AS revision,
       stg_file_name, stg_file_row_number FROM match_docs
