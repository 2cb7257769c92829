-- uses: answers
SELECT run_at, location_id, name AS city, attempt, payload, (run_at, location_id) AS origin,
       CASE WHEN payload IS NOT NULL
            THEN coalesce(json_array_length(payload, '$.hourly.time'), 0) END::INT AS hourly_records
FROM (SELECT DISTINCT run_at FROM answers)
CROSS JOIN locations
LEFT JOIN (
    SELECT * FROM answers WHERE attempt BETWEEN 1 AND 3 AND payload IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, location_id ORDER BY attempt) = 1
) USING (run_at, location_id)
