WITH RECURSIVE passes AS (
    SELECT city, count(*) AS readings, 0 AS rounds, list(temperature_c) AS remaining
    FROM weather_history
    GROUP BY city
    UNION ALL
    SELECT city, readings, rounds + 1,
           [x FOR x IN remaining IF abs(x - mean) <= 3 * deviation + 0.000001] AS inliers
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS deviation FROM passes)
    WHERE rounds < 10 AND len(inliers) < len(remaining)
)
SELECT city, readings, len(remaining) AS kept, rounds, list_avg(remaining) AS mean_c,
       list_stddev_pop(remaining) AS stddev_c, list_min(remaining) AS min_c, list_max(remaining) AS max_c
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY city)
