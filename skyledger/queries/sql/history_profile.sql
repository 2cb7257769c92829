-- uses: stored
WITH measured(month, measure, value, impossible) AS (
    SELECT month, 'temperature_c', temperature_c, temperature_c NOT BETWEEN -90 AND 60 FROM stored
    UNION ALL SELECT month, 'humidity_pct', humidity_pct, humidity_pct NOT BETWEEN 0 AND 100 FROM stored
    UNION ALL SELECT month, 'wind_speed_kmh', wind_speed_kmh, wind_speed_kmh < 0 FROM stored
    UNION ALL SELECT month, 'precipitation_mm', precipitation_mm, precipitation_mm < 0 FROM stored
    UNION ALL SELECT month, 'weather_code', weather_code, weather_code NOT BETWEEN 0 AND 99 FROM stored
)
SELECT month, measure, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (impossible) AS out_of_range
FROM measured
GROUP BY month, measure
