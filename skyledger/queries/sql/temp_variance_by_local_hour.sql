-- uses: local_readings
SELECT local_hour, count(*) AS readings, count(DISTINCT city) AS cities,
       avg(temperature_c) AS avg_temp_c,
       sum((temperature_c - own_mean) ** 2) / nullif(readings - cities, 0) AS pooled_variance
FROM (SELECT *, avg(temperature_c) OVER (PARTITION BY city, local_hour) AS own_mean FROM local_readings)
GROUP BY local_hour
