-- uses: payloads=archived, texts=payload_texts, typed
SELECT file_name, pos,
       city, timestamp, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, weather_code
FROM typed
