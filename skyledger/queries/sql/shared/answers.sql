SELECT DISTINCT run_at AT TIME ZONE 'UTC' AS run_at, location_id, attempt,
       received_at AT TIME ZONE 'UTC' AS received_at, http_status, elapsed_ms,
       CASE WHEN http_status = 200 AND json_valid(body)
            THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS payload
FROM api_responses
