-- uses: valid
SELECT city, period, count(*) AS readings,
       round((sum(nano_c) // (count(*) * 1000000)) / 10) / 100 + 0 AS avg_temp_c,
       round(min(exact_c), 2)::DOUBLE AS min_temp_c,
       round(max(exact_c), 2)::DOUBLE AS max_temp_c
FROM (
    SELECT unnest([city, NULL]) AS city, period, exact_c, nano_c
    FROM (SELECT *, unnest([month, strftime(date, '%Y'), 'all']) AS period FROM valid)
)
GROUP BY city, period
