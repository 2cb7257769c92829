-- uses: daily_extremes
WITH contests AS (
    SELECT city, date, 'high' AS kind, high AS value, high AS score FROM daily_extremes
    UNION ALL
    SELECT city, date, 'low', low, -low FROM daily_extremes
)
SELECT a.city, a.date, a.kind, a.value AS record_c, b.value AS previous_record_c, b.date AS previous_date
FROM contests a JOIN contests b ON a.city = b.city AND a.kind = b.kind AND b.date < a.date
QUALIFY row_number() OVER (PARTITION BY a.city, a.date, a.kind ORDER BY b.score DESC, b.date) = 1
    AND a.score > b.score
