-- uses: valid
WITH months AS (
    SELECT city, month, sum(nano_c) AS total, count(*)::HUGEINT AS n,
           lag(total) OVER by_month AS total_before, lag(n) OVER by_month AS n_before
    FROM valid
    GROUP BY city, month
    WINDOW by_month AS (PARTITION BY city ORDER BY month)
)
SELECT city, month,
       round((total // (n * 1000000)) / 10) / 100 + 0 AS avg_temp_c,
       round(((total * n_before - total_before * n) // (n * n_before * 1000000)) / 10) / 100 + 0
           AS mom_change_c
FROM months
