-- uses: daily_extremes, places
SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, date, count(*) AS cities,
       avg(mean) AS avg_temp_c, min(low) AS min_temp_c, max(high) AS max_temp_c
FROM daily_extremes JOIN places USING (city)
GROUP BY cell_lat, cell_lon, date
