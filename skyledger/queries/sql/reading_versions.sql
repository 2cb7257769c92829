-- uses: texts=feed_texts, typed
WITH kept AS (
    SELECT * FROM typed WHERE complete
    QUALIFY row_number() OVER (PARTITION BY city, timestamp, fetched_at ORDER BY reading_id) = 1
),
compared AS (
    SELECT *, temperature_c IS DISTINCT FROM lag(temperature_c) OVER by_fetch
              OR wind_speed_kmh IS DISTINCT FROM lag(wind_speed_kmh) OVER by_fetch AS changed
    FROM kept
    WINDOW by_fetch AS (PARTITION BY city, timestamp ORDER BY fetched_at)
),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY city, timestamp ORDER BY fetched_at))::INT AS version
    FROM compared
)
SELECT city, timestamp, version, temperature_c, wind_speed_kmh, min(fetched_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY city, timestamp ORDER BY version) AS valid_to,
       count(*) AS fetches
FROM numbered
GROUP BY city, timestamp, version, temperature_c, wind_speed_kmh
