-- uses: valid
SELECT city, timestamp, temperature_c, rank() OVER hottest_first AS temp_rank_in_city
FROM valid
WINDOW hottest_first AS (PARTITION BY city ORDER BY temperature_c DESC)
