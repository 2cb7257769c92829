-- uses: valid
SELECT city, date, month, min(temperature_c) AS low, max(temperature_c) AS high,
       avg(temperature_c) AS mean
FROM valid
GROUP BY city, date, month
