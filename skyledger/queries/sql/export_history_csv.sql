-- uses: stored
SELECT id, city, strftime(timestamp, '%Y-%m-%d %H:%M:%S+00:00') AS timestamp_text,
       temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, weather_code, anomaly_flag,
       strftime(loaded_at, '%Y-%m-%d %H:%M:%S') AS loaded_at_text
FROM stored
