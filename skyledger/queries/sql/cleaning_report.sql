-- uses: texts=feed_texts, typed
WITH fates AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, fetched_at) AS batch_start,
           temperature_c IS NULL OR wind_speed_kmh IS NULL AS unmeasured,
           row_number() OVER (PARTITION BY batch_start, city, timestamp, complete ORDER BY reading_id) AS place
    FROM typed
)
SELECT batch_start, count(*) AS raw_rows,
       count(*) FILTER (unmeasured) AS missing_measure,
       count(*) FILTER (NOT unmeasured AND NOT complete) AS missing_key,
       count(*) FILTER (complete AND place > 1) AS duplicates,
       count(*) FILTER (complete AND place = 1) AS kept,
       count(*) FILTER (complete AND place = 1 AND implausible) AS flagged,
       count(DISTINCT city) FILTER (complete) AS cities
FROM fates
GROUP BY batch_start
