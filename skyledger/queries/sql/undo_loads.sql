-- uses: stored
WITH marked AS (SELECT *, loaded_at::DATE = max(loaded_at::DATE) OVER () AS removed FROM stored),
months AS (
    SELECT city, month,
           count_if(removed)::BIGINT AS removed_rows, count_if(NOT removed)::BIGINT AS remaining_rows,
           sum(nano_c) FILTER (anomaly_flag = 0) AS old_total,
           nullif(count_if(anomaly_flag = 0), 0) AS old_n,
           sum(nano_c) FILTER (anomaly_flag = 0 AND NOT removed) AS total,
           nullif(count_if(anomaly_flag = 0 AND NOT removed), 0) AS n,
           lag(total IGNORE NULLS) OVER by_month AS total_before,
           lag(n IGNORE NULLS) OVER by_month AS n_before
    FROM marked
    GROUP BY city, month
    WINDOW by_month AS (PARTITION BY city ORDER BY month)
)
SELECT city, month, removed_rows, remaining_rows,
       round((old_total // (old_n * 1000000)) / 10) / 100 + 0 AS old_avg_temp_c,
       round((total // (n * 1000000)) / 10) / 100 + 0 AS avg_temp_c,
       round(((total * n_before - total_before * n) // (n * n_before * 1000000)) / 10) / 100 + 0
           AS mom_change_c
FROM months
WHERE removed_rows > 0
