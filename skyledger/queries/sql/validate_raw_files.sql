-- uses: payloads=named_files, inspected
SELECT file_name, archive_date, status, city,
       CASE status WHEN 'ok' THEN list_max(lengths) WHEN 'empty' THEN 0 END::INT AS records
FROM inspected
WHERE archive_date IS NOT NULL
UNION ALL
SELECT file_name, NULL, 'ignored', NULL, NULL FROM inspected WHERE archive_date IS NULL
