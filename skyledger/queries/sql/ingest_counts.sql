-- uses: outcomes
SELECT run_at, count(*) AS requested, count(payload) AS fetched, requested - fetched AS skipped,
       coalesce(sum(hourly_records), 0)::BIGINT AS hourly_records
FROM outcomes
GROUP BY run_at
