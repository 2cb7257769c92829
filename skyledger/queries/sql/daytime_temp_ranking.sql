-- uses: local_readings
SELECT city, count(*) AS readings,
       round((sum(nano_c) // (count(*) * 1000000)) / 10) / 100 + 0 AS avg_daytime_temp_c,
       rank() OVER (ORDER BY avg_daytime_temp_c DESC) AS temp_rank
FROM local_readings
WHERE local_hour BETWEEN 6 AND 17
GROUP BY city
