-- uses: outcomes
SELECT replace(lower(city), ' ', '_') || strftime(run_at, '_%Y%m%d.json') AS file_name,
       city, run_at, hourly_records, count(*) OVER (PARTITION BY file_name) AS writes
FROM outcomes
WHERE payload IS NOT NULL AND city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY origin DESC) = 1
