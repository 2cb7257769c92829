-- uses: texts=feed_texts, valid_after_load
SELECT city, date, count(*) FILTER (is_new) AS added, count(*) AS readings,
       round((sum(nano_c) // (count(*) * 1000000)) / 10) / 100 + 0 AS avg_temp_c,
       round(min(exact_c), 2)::DOUBLE AS min_temp_c,
       round(max(exact_c), 2)::DOUBLE AS max_temp_c,
       if(added = readings, 'inserted', 'updated') AS action
FROM valid_after_load
GROUP BY city, date
HAVING added > 0
