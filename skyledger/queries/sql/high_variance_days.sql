-- uses: valid
SELECT city, date,
       round(max(exact_c) - min(exact_c), 2)::DOUBLE AS temp_range_c,
       round(max(exact_c), 2)::DOUBLE AS max_temp_c,
       round(min(exact_c), 2)::DOUBLE AS min_temp_c
FROM valid
GROUP BY city, date
HAVING temp_range_c > 10
