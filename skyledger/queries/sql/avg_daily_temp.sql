-- uses: valid
SELECT city, date,
       round((sum(nano_c) // (count(*) * 1000000)) / 10) / 100 + 0 AS avg_temp_c,
       round(min(exact_c), 2)::DOUBLE AS min_temp_c,
       round(max(exact_c), 2)::DOUBLE AS max_temp_c
FROM valid
GROUP BY city, date
