-- uses: latest_fetches, stored
WITH written AS (
    SELECT f.*, if(s.id IS NULL, 'inserted', 'replaced') AS action
    FROM latest_fetches f LEFT JOIN stored s USING (city, timestamp)
    WHERE s.id IS NULL OR f.fetched_at > s.loaded_at
)
SELECT city, timestamp, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, weather_code,
       implausible::INT AS anomaly_flag, action
FROM written
UNION ALL
SELECT city, timestamp, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, weather_code,
       anomaly_flag, 'kept'
FROM stored ANTI JOIN written USING (city, timestamp)
