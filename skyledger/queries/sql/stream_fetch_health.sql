-- uses: answers
SELECT time_bucket(INTERVAL 5 MINUTES, received_at) AS period_start, count(*) AS attempts,
       count(payload) AS succeeded,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status = 429) AS throttled,
       attempts - succeeded - timeouts - throttled AS other_failures,
       count(*) FILTER (attempt > 1) AS retries,
       max(elapsed_ms) AS max_elapsed_ms
FROM answers
GROUP BY period_start
