SELECT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at), reading_id AS arrival FROM raw_readings
