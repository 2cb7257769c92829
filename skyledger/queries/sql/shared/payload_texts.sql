-- uses: inspected
SELECT *, (origin, pos) AS arrival
FROM (
    SELECT * EXCLUDE (payload, arrays, lengths),
           unnest(range(list_max(lengths)))::INT AS pos,
           unnest(arrays[1]) AS time,
           unnest(arrays[2]) AS temperature_2m,
           unnest(arrays[3]) AS relative_humidity_2m,
           unnest(arrays[4]) AS wind_speed_10m,
           unnest(arrays[5]) AS precipitation,
           unnest(arrays[6]) AS weathercode
    FROM inspected
    WHERE status = 'ok'
)
