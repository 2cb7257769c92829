-- uses: stored
WITH expected AS (
    SELECT city, today,
           unnest(range(today - INTERVAL 7 DAYS, today + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS timestamp
    FROM (SELECT DISTINCT name AS city FROM locations WHERE name IS NOT NULL),
         (SELECT max(date) AS today FROM stored)
)
SELECT city, count(*) AS missing_hours, min(timestamp) AS first_missing,
       (max(today) - first_missing::DATE)::INT AS past_days,
       (SELECT max(s.timestamp) FROM stored s WHERE s.city = expected.city) AS last_stored
FROM expected ANTI JOIN stored USING (city, timestamp)
GROUP BY city
