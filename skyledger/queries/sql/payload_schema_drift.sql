-- uses: archived
WITH files AS (
    SELECT *, count(*) OVER (PARTITION BY archive_date) AS files
    FROM archived
    WHERE json_type(payload, '$.hourly') = 'OBJECT'
),
arrays AS (
    SELECT archive_date, files, entry.key AS field, entry.value ->> '$[*]' AS items,
           (SELECT u.value ->> '$' FROM json_each(payload, '$.hourly_units') u
            WHERE u.key = entry.key AND u.type = 'VARCHAR') AS unit
    FROM files, json_each(payload, '$.hourly') entry
    WHERE entry.type = 'ARRAY'
)
SELECT archive_date, field,
       field IN ('time', 'temperature_2m', 'relative_humidity_2m', 'wind_speed_10m',
                 'precipitation', 'weathercode') AS known,
       count(*) AS files_with,
       max(files) - count(*) AS files_without,
       sum(len(items))::BIGINT AS elements,
       sum(len([x FOR x IN items IF x IS NULL]))::BIGINT AS null_elements,
       count(DISTINCT unit) AS units
FROM arrays
GROUP BY archive_date, field
