-- uses: valid
WITH counts(analysis, row_count) AS (
    SELECT 'avg_daily_temp', count(DISTINCT (city, date)) FROM valid
    UNION ALL
    SELECT 'hottest_coldest_hours', coalesce(sum(n), 0)::BIGINT
    FROM (SELECT least(count(DISTINCT temperature_c), 2) AS n FROM valid GROUP BY city)
    UNION ALL
    SELECT 'windiest_city_per_day', count(*)
    FROM (SELECT round(max(wind_speed_kmh)::DECIMAL(28, 9), 2) AS wind FROM stored GROUP BY city, date
          QUALIFY wind = max(wind) OVER (PARTITION BY date))
    UNION ALL
    SELECT 'monthly_temp_trend', count(DISTINCT (city, month)) FROM valid
    UNION ALL
    SELECT 'hourly_temp_rank', count(*) FROM valid
    UNION ALL
    SELECT 'high_variance_days', count(*)
    FROM (SELECT 1 FROM valid GROUP BY city, date HAVING round(max(exact_c) - min(exact_c), 2) > 10)
)
SELECT analysis, unnest(['csv', 'parquet']) AS format, 'ok' AS status, row_count FROM counts
