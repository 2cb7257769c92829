-- uses: valid
SELECT threshold_c, city, count(*) AS days,
       count(*) FILTER (range_c > threshold_c) AS wide_days,
       max(range_c) FILTER (range_c > threshold_c) AS widest_range_c
FROM (SELECT city, round(max(exact_c) - min(exact_c), 2)::DOUBLE AS range_c FROM valid GROUP BY city, date),
     (SELECT unnest([5, 10, 15])::DOUBLE AS threshold_c)
GROUP BY threshold_c, city
