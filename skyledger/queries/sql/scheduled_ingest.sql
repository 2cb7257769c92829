-- uses: payloads=archived, texts=payload_texts, inserted
SELECT city, timestamp, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, weather_code,
       implausible::INT AS anomaly_flag
FROM inserted
