-- uses: valid
WITH steps AS (
    SELECT city, timestamp, temperature_c,
           CASE WHEN lag(timestamp) OVER series >= timestamp - INTERVAL 1 HOUR
                THEN exact_c - lag(exact_c) OVER series END AS over_before,
           CASE WHEN lead(timestamp) OVER series <= timestamp + INTERVAL 1 HOUR
                THEN exact_c - lead(exact_c) OVER series END AS over_after
    FROM valid
    WINDOW series AS (PARTITION BY city ORDER BY timestamp)
),
chains AS (
    SELECT *,
           sum(if(over_before = 0, 0, 1)) OVER (PARTITION BY city ORDER BY timestamp) AS chain,
           (round(over_before, 2) > 8 AND round(over_after, 2) > 8)
               OR (round(over_before, 2) < -8 AND round(over_after, 2) < -8) AS spike
    FROM steps
)
SELECT city, timestamp, temperature_c, if(spike, 'spike', 'stuck') AS reason,
       count(*) OVER (PARTITION BY city, chain) AS run_length
FROM chains
QUALIFY spike OR run_length >= 6
