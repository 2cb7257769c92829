-- uses: texts=feed_texts, typed
SELECT city, timestamp, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, weather_code,
       fetched_at
FROM typed
WHERE complete AND NOT implausible AND timestamp <= fetched_at
QUALIFY row_number() OVER (PARTITION BY city ORDER BY timestamp DESC, fetched_at DESC, reading_id) = 1
