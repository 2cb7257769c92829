-- uses: texts=feed_texts, typed
WITH plausible AS (SELECT DISTINCT * FROM typed WHERE complete AND NOT implausible),
settled AS (
    SELECT city, timestamp, temperature_c AS settled_c FROM plausible WHERE fetched_at >= timestamp
    QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY fetched_at DESC, reading_id) = 1
)
SELECT reading_id, city, timestamp, fetched_at, temperature_c AS forecast_c, settled_c
FROM plausible JOIN settled USING (city, timestamp)
WHERE timestamp > fetched_at
