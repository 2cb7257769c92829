-- uses: stored
SELECT city, date, round(max(wind_speed_kmh)::DECIMAL(28, 9), 2)::DOUBLE AS max_wind_kmh
FROM stored
GROUP BY city, date
QUALIFY max_wind_kmh = max(max_wind_kmh) OVER (PARTITION BY date)
