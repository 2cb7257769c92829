-- The history with times in UTC, and exact values as whole billionths.
SELECT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp, loaded_at AT TIME ZONE 'UTC' AS loaded_at),
       (timestamp AT TIME ZONE 'UTC')::DATE AS date,
       strftime(timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month,
       temperature_c::DECIMAL(28, 9) AS exact_c,
       (temperature_c::DECIMAL(28, 9) * 1000000000)::HUGEINT AS nano_c
FROM weather_history
