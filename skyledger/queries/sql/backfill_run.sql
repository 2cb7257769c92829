-- uses: payloads=outcomes, texts=payload_texts, typed, stored
-- A missing whole hour is always asked for, so the first run that is offered it fills it.
WITH offered AS (
    SELECT run_at, location_id, pos, city, timestamp
    FROM typed ANTI JOIN stored USING (city, timestamp)
    WHERE complete AND run_at::DATE - timestamp::DATE BETWEEN 0 AND 7
),
expected AS (
    SELECT run_at, city,
           unnest(range(run_at::DATE - 7, run_at::DATE + 1, INTERVAL 1 HOUR)) AS timestamp
    FROM (SELECT DISTINCT run_at, city FROM payloads WHERE city IS NOT NULL)
),
gaps AS (
    SELECT run_at, city, min(timestamp)::DATE AS since, count(*) AS missing_before,
           count_if(filled_at IS DISTINCT FROM run_at)::BIGINT AS missing_after
    FROM expected
    ANTI JOIN stored USING (city, timestamp)
    LEFT JOIN (SELECT city, timestamp, min(run_at) AS filled_at FROM offered GROUP BY ALL)
        USING (city, timestamp)
    WHERE filled_at IS NULL OR filled_at >= run_at
    GROUP BY run_at, city
),
loaded AS (
    SELECT run_at, location_id, count(*) AS inserted
    FROM (SELECT * FROM offered JOIN gaps USING (run_at, city)
          WHERE timestamp >= since
          QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY run_at, location_id, pos) = 1)
    GROUP BY ALL
)
SELECT run_at, location_id, city, (run_at::DATE - since)::INT AS past_days,
       payload IS NOT NULL AS fetched, missing_before, coalesce(inserted, 0) AS inserted, missing_after
FROM payloads JOIN gaps USING (run_at, city) LEFT JOIN loaded USING (run_at, location_id)
