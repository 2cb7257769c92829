-- uses: texts=feed_texts, first_arrivals
SELECT DISTINCT t.reading_id, t.city, t.time,
       CASE WHEN t.temperature_c IS NULL THEN 'no_temperature'
            WHEN t.wind_speed_kmh IS NULL THEN 'no_wind'
            WHEN t.city IS NULL THEN 'no_city'
            WHEN t.timestamp IS NULL THEN 'bad_time'
            ELSE 'duplicate' END AS reason,
       CASE WHEN t.complete THEN w.reading_id END AS kept_reading_id
FROM typed t LEFT JOIN first_arrivals w USING (city, timestamp)
WHERE t.reading_id IS DISTINCT FROM w.reading_id
