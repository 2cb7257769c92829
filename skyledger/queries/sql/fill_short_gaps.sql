-- uses: valid
WITH pairs AS (
    SELECT city, timestamp AS t0, temperature_c AS c0, wind_speed_kmh AS w0,
           lead(timestamp) OVER series AS t1, lead(temperature_c) OVER series AS c1,
           lead(wind_speed_kmh) OVER series AS w1
    FROM valid
    WINDOW series AS (PARTITION BY city ORDER BY timestamp)
),
hours AS (
    SELECT *, unnest(range(date_trunc('hour', t0) + INTERVAL 1 HOUR, t1, INTERVAL 1 HOUR)) AS t
    FROM pairs
    WHERE t1 <= t0 + INTERVAL 6 HOURS
)
SELECT city, timestamp, temperature_c, wind_speed_kmh, false AS filled
FROM valid
WHERE timestamp = date_trunc('hour', timestamp)
UNION ALL
SELECT city, t, c0 + (c1 - c0) * epoch(t - t0) / epoch(t1 - t0),
       w0 + (w1 - w0) * epoch(t - t0) / epoch(t1 - t0), true
FROM hours
