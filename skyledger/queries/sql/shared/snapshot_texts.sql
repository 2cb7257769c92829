-- The complete lines of the snapshots that have a flag, under the feed's column names.
WITH lines AS (
    SELECT file_name, string_split(split_part(body, chr(10), 1), ',') AS header,
           unnest(regexp_extract_all(body, '((?:"[^"]*"|[^"\n])*)\n', 1)) AS line,
           generate_subscripts(regexp_extract_all(body, '((?:"[^"]*"|[^"\n])*)\n', 1), 1) AS pos
    FROM snapshot_files
),
split AS (
    SELECT *, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM lines
)
SELECT file_name, (file_name, pos) AS arrival,
       fields[list_position(header, 'city')] AS city,
       translate(fields[list_position(header, 'timestamp')], ' T', 'T ') AS time,
       fields[list_position(header, 'temperature_c')] AS temperature_2m,
       fields[list_position(header, 'humidity_pct')] AS relative_humidity_2m,
       fields[list_position(header, 'wind_speed_kmh')] AS wind_speed_10m,
       fields[list_position(header, 'precipitation_mm')] AS precipitation,
       fields[list_position(header, 'weather_code')] AS weathercode,
       fields[list_position(header, 'anomaly_flag')] AS flag
FROM split
WHERE pos > 1 AND len(fields) = len(header) AND flag IN ('True', 'False')
