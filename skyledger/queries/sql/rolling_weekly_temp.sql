-- uses: valid
WITH days AS (
    SELECT city, date, round((sum(nano_c) // (count(*) * 1000000)) / 10) / 100 + 0 AS avg_temp_c
    FROM valid
    GROUP BY city, date
)
SELECT d.city, d.date, count(DISTINCT v.date)::INT AS days_present, d.avg_temp_c,
       round((sum(nano_c) // (count(*) * 1000000)) / 10) / 100 + 0 AS week_avg_c,
       round(min(exact_c), 2)::DOUBLE AS week_min_c,
       round(max(exact_c), 2)::DOUBLE AS week_max_c
FROM days d JOIN valid v ON v.city = d.city AND v.date BETWEEN d.date - 6 AND d.date
GROUP BY d.city, d.date, d.avg_temp_c
