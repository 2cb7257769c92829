SELECT file_name, saved_at,
       try_strptime(regexp_extract(file_name, '_(\d{8})\.json$', 1), '%Y%m%d')::DATE AS archive_date,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS payload,
       CASE WHEN json_type(payload, '$._city') = 'VARCHAR' THEN payload ->> '$._city' END AS city,
       (saved_at, file_name) AS origin
FROM raw_files
