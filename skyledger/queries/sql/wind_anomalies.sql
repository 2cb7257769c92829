-- uses: stored
SELECT city, timestamp, wind_speed_kmh, mean_kmh, stddev_kmh,
       (wind_speed_kmh - mean_kmh) / stddev_kmh AS z_score
FROM stored JOIN (
    SELECT city, avg(wind_speed_kmh) AS mean_kmh, stddev_samp(wind_speed_kmh) AS stddev_kmh
    FROM stored
    GROUP BY city
    HAVING count(DISTINCT wind_speed_kmh) > 1
) USING (city)
WHERE z_score > 4
