-- uses: texts=feed_texts, first_arrivals
WITH plausible AS (
    SELECT city, timestamp::DATE AS date, temperature_c::DECIMAL(28, 9) AS exact_c,
           (exact_c * 1000000000)::HUGEINT AS nano_c
    FROM first_arrivals
    WHERE NOT implausible
)
SELECT city, date, count(*) AS readings,
       round((sum(nano_c) // (count(*) * 1000000)) / 10) / 100 + 0 AS avg_temp_c,
       round(min(exact_c), 2)::DOUBLE AS min_temp_c,
       round(max(exact_c), 2)::DOUBLE AS max_temp_c,
       round(max(exact_c) - min(exact_c), 2)::DOUBLE AS temp_range_c,
       temp_range_c > 10 AS wide_range
FROM plausible
GROUP BY city, date
