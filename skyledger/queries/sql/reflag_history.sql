-- uses: stored
SELECT id, city, timestamp, temperature_c, anomaly_flag AS old_flag,
       (temperature_c NOT BETWEEN -90 AND 60)::INT AS new_flag
FROM stored
WHERE old_flag <> new_flag
