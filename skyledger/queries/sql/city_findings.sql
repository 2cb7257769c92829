-- uses: valid, monthly_trend
WITH days AS (
    SELECT city, date, count(*) AS n, max(temperature_c) AS high, min(temperature_c) AS low,
           round((sum(nano_c) // (count(*) * 1000000)) / 10) AS mean,
           round(max(exact_c) - min(exact_c), 2) > 10 AS wide
    FROM valid
    GROUP BY city, date
),
temperatures AS (
    SELECT city, count(*) AS days, first(date ORDER BY mean DESC, date) AS warmest_date,
           max(high) AS hottest_c, min(low) AS coldest_c, sum(n) AS readings,
           count_if(wide) AS wide_days
    FROM days
    GROUP BY city
),
leads AS (
    SELECT city, count(*) AS windiest_days
    FROM (SELECT city, round(max(wind_speed_kmh)::DECIMAL(28, 9), 2) AS wind
          FROM stored GROUP BY city, date
          QUALIFY wind = max(wind) OVER (PARTITION BY date))
    GROUP BY city
),
latest AS (SELECT * FROM monthly_trend QUALIFY month = max(month) OVER (PARTITION BY city))
SELECT city, coalesce(days, 0) AS days, warmest_date, hottest_c, coldest_c,
       coalesce(windiest_days, 0) AS windiest_days, month AS latest_month, mom_change_c,
       coalesce(readings, 0)::BIGINT AS readings,
       (SELECT count(*) FROM valid v
        WHERE v.city = temperatures.city AND v.temperature_c = hottest_c) AS hottest_hours,
       coalesce(wide_days, 0)::BIGINT AS wide_days
FROM temperatures FULL JOIN leads USING (city) LEFT JOIN latest USING (city)
