-- uses: stored
SELECT date, count(*) AS row_count, count(DISTINCT city) AS cities,
       count(*) FILTER (anomaly_flag <> 0) AS flagged,
       min(id) AS min_id, max(id) AS max_id, max(loaded_at) AS last_loaded_at
FROM stored
GROUP BY date
