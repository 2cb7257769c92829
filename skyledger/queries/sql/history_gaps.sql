-- uses: stored
SELECT *, len([h FOR h IN range(date_trunc('hour', last_before), first_after, INTERVAL 1 HOUR)
               IF h > last_before]) AS missing_hours
FROM (
    SELECT city, lag(timestamp) OVER (PARTITION BY city ORDER BY timestamp) AS last_before,
           timestamp AS first_after
    FROM stored
)
WHERE first_after > last_before + INTERVAL 1 HOUR
