-- uses: stored
WITH prevailing AS (
    SELECT city, date, weather_code AS prevailing_code
    FROM stored
    WHERE weather_code IS NOT NULL
    GROUP BY city, date, weather_code
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY count(*) DESC, weather_code DESC) = 1
),
days AS (
    SELECT city, date, count(*) AS readings, count(*) FILTER (precipitation_mm > 0) AS wet_hours,
           round((sum((humidity_pct::DECIMAL(28, 9) * 1000000000)::HUGEINT)
                  // (count(humidity_pct) * 1000000)) / 10) / 100 + 0 AS avg_humidity_pct,
           round((sum((wind_speed_kmh::DECIMAL(28, 9) * 1000000000)::HUGEINT)
                  // (count(*) * 1000000)) / 10) / 100 + 0 AS avg_wind_kmh,
           round(max(wind_speed_kmh)::DECIMAL(28, 9), 2)::DOUBLE AS max_wind_kmh,
           round(sum(precipitation_mm::DECIMAL(28, 9)), 2)::DOUBLE AS total_precipitation_mm
    FROM stored
    GROUP BY city, date
)
SELECT * FROM days LEFT JOIN prevailing USING (city, date)
