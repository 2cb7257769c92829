-- uses: valid
SELECT city, min(timestamp) AS timestamp, temperature_c,
       if(temperature_c = high, 'hottest', 'coldest') AS label
FROM valid JOIN (
    SELECT city, min(temperature_c) AS low, max(temperature_c) AS high FROM valid GROUP BY city
) USING (city)
WHERE temperature_c IN (low, high)
GROUP BY city, temperature_c, high
