-- The rows of a relation named payloads, with the six known arrays and a status.
SELECT *,
       [CASE WHEN json_type(a) = 'ARRAY' THEN a ->> '$[*]' END
        FOR a IN json_extract(payload, [
            '$.hourly.time', '$.hourly.temperature_2m', '$.hourly.relative_humidity_2m',
            '$.hourly.wind_speed_10m', '$.hourly.precipitation', '$.hourly.weathercode'])] AS arrays,
       [len(a) FOR a IN arrays] AS lengths,
       CASE WHEN payload IS NULL THEN 'unreadable'
            WHEN city IS NULL THEN 'no_city'
            WHEN list_min(lengths) < list_max(lengths) THEN 'uneven'
            WHEN coalesce(list_max(lengths), 0) = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM payloads
