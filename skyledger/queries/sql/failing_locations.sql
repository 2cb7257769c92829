-- uses: outcomes
WITH streaks AS (
    SELECT location_id, city, last_fetched_at, count(*) AS failed_runs, min(run_at) AS failing_since
    FROM outcomes JOIN (
        SELECT location_id, max(run_at) FILTER (payload IS NOT NULL) AS last_fetched_at
        FROM outcomes
        GROUP BY location_id
    ) USING (location_id)
    WHERE (run_at <= last_fetched_at) IS NOT TRUE
    GROUP BY location_id, city, last_fetched_at
)
SELECT streaks.*,
       CASE WHEN http_status = 200 THEN 'the body is not a JSON object'
            ELSE concat_ws(': ', coalesce('status ' || http_status, 'no answer'), body) END AS last_error
FROM streaks LEFT JOIN (
    SELECT DISTINCT location_id, http_status, body
    FROM api_responses
    WHERE attempt = 3 AND run_at = (SELECT max(run_at) FROM api_responses)
) USING (location_id)
