-- uses: outcomes
SELECT run_at, location_id, city, payload IS NOT NULL AS fetched, coalesce(attempt, 3) AS attempts,
       [0, 2, 6][attempts] AS backoff_seconds, hourly_records
FROM outcomes
