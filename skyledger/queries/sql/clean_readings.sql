-- uses: texts=feed_texts, first_arrivals
SELECT city, timestamp, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, weather_code,
       implausible AS anomaly_flag
FROM first_arrivals
