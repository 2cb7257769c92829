-- uses: payloads=outcomes, texts=payload_texts, inserted
WITH requests AS (
    SELECT run_at, count(*) AS requested, count(payload) AS fetched,
           count(*) FILTER (status IN ('no_city', 'uneven')) AS malformed_payloads
    FROM inspected
    GROUP BY run_at
),
fates AS (
    SELECT *, temperature_c IS NULL OR wind_speed_kmh IS NULL AS unmeasured,
           row_number() OVER (PARTITION BY run_at, city, timestamp, complete ORDER BY arrival) AS place
    FROM typed
)
SELECT run_at,
       CASE WHEN bool_or(complete) THEN 'loaded' WHEN fetched > 0 THEN 'no_clean_rows'
            ELSE 'no_payloads' END AS status,
       requested, fetched, malformed_payloads,
       count(place) AS raw_rows,
       count(*) FILTER (unmeasured) AS missing_measure,
       count(*) FILTER (NOT unmeasured AND NOT complete) AS missing_key,
       count(*) FILTER (complete AND place > 1) AS duplicates,
       count(*) FILTER (complete AND place = 1) AS kept,
       count(*) FILTER (complete AND place = 1 AND implausible) AS flagged,
       count(DISTINCT city) FILTER (complete) AS cities,
       (SELECT count(*) FROM inserted i WHERE i.run_at = requests.run_at) AS inserted
FROM requests LEFT JOIN fates USING (run_at)
GROUP BY run_at, requested, fetched, malformed_payloads
