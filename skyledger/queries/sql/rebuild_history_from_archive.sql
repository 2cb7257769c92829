-- uses: payloads=archived, texts=payload_texts, typed
WITH keys AS (
    SELECT archive_date, archive_date = min(archive_date) OVER (PARTITION BY city, timestamp) AS oldest
    FROM (SELECT DISTINCT archive_date, city, timestamp FROM typed WHERE complete)
),
days AS (
    SELECT archive_date, count(*) AS files,
           count(*) FILTER (status NOT IN ('ok', 'empty')) AS skipped_files,
           (SELECT count(*) FROM keys WHERE keys.archive_date = i.archive_date) AS clean_rows,
           (SELECT count(*) FROM keys WHERE keys.archive_date = i.archive_date AND oldest) AS inserted_rows
    FROM inspected i
    GROUP BY archive_date
)
SELECT *, (sum(inserted_rows) OVER (ORDER BY archive_date))::BIGINT AS table_rows FROM days
