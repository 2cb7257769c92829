-- uses: texts=snapshot_texts, first_arrivals, inserted
SELECT city, timestamp, temperature_c, humidity_pct, wind_speed_kmh, precipitation_mm, weather_code,
       (flag = 'True')::INT AS anomaly_flag, file_name
FROM inserted
