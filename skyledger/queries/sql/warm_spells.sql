-- uses: daily_extremes
WITH thresholds AS (
    SELECT city, list(high ORDER BY high)[(4 * count(*) + 4) // 5] AS threshold_c
    FROM daily_extremes
    GROUP BY city
),
warm AS (
    SELECT *, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INT AS spell
    FROM daily_extremes JOIN thresholds USING (city)
    WHERE high > threshold_c
)
SELECT city, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days, threshold_c,
       max(high) AS peak_c
FROM warm
GROUP BY city, spell, threshold_c
HAVING count(*) >= 3
