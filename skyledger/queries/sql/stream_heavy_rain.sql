-- uses: stored
SELECT city, time_bucket(INTERVAL 6 HOURS, timestamp) - to_hours(back) AS period_start,
       period_start + INTERVAL 24 HOURS AS period_end, count(*) AS wet_hours,
       round(sum(precipitation_mm::DECIMAL(28, 9)), 2)::DOUBLE AS total_mm,
       round(max(precipitation_mm::DECIMAL(28, 9)), 2)::DOUBLE AS peak_mm
FROM stored, (SELECT unnest([0, 6, 12, 18]) AS back)
WHERE precipitation_mm > 0
GROUP BY city, period_start
HAVING total_mm >= 20
