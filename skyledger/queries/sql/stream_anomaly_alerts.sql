-- uses: texts=feed_texts, typed
SELECT city, timestamp, temperature_c, if(temperature_c < -90, 'too_cold', 'too_hot') AS kind,
       reading_id, fetched_at
FROM typed
WHERE complete AND implausible
QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY reading_id) = 1
