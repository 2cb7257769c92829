-- uses: texts=feed_texts, first_arrivals
SELECT city, timestamp::DATE AS date,
       round(max(wind_speed_kmh)::DECIMAL(28, 9), 2)::DOUBLE AS max_wind_kmh
FROM first_arrivals
GROUP BY city, date
QUALIFY max_wind_kmh = max(max_wind_kmh) OVER (PARTITION BY date)
