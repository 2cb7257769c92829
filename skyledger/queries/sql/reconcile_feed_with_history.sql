-- uses: latest_fetches, stored
WITH compared AS (
    SELECT city, timestamp, s.loaded_at,
           f.temperature_c = s.temperature_c AND f.wind_speed_kmh = s.wind_speed_kmh AS equal
    FROM latest_fetches f LEFT JOIN stored s USING (city, timestamp)
)
SELECT city, timestamp::DATE AS date, count(*) AS feed_hours,
       count(*) FILTER (equal IS NULL) AS not_stored,
       count(*) FILTER (equal) AS same,
       count(*) FILTER (NOT equal) AS different,
       count(*) FILTER (NOT equal AND timestamp > loaded_at) AS stale_forecasts
FROM compared
GROUP BY city, date
