-- The rows of a relation named texts, with the time and the five measures parsed.
WITH parsed AS (
    SELECT *,
           regexp_extract(
               time,
               '^(\d{4}-\d\d-\d\d)T((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d)?(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
               ['day', 'clock', 'second', 'sign', 'hours', 'minutes']) AS part,
           [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(trim(x) AS DOUBLE)) THEN try_cast(trim(x) AS DOUBLE) END
            FOR x IN [temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation, weathercode]
           ] AS number
    FROM texts
)
SELECT * EXCLUDE (part, number),
       try_cast(part.day || ' ' || part.clock || part.second AS TIMESTAMP) - to_minutes(coalesce(
           try_cast(part.sign || part.hours AS INT) * 60 + try_cast(part.sign || part.minutes AS INT), 0
       )) AS timestamp,
       number[1] AS temperature_c,
       number[2] AS humidity_pct,
       number[3] AS wind_speed_kmh,
       number[4] AS precipitation_mm,
       try_cast(trunc(number[5]) AS INT) AS weather_code,
       temperature_c NOT BETWEEN -90 AND 60 AS implausible,
       city IS NOT NULL AND timestamp IS NOT NULL
           AND temperature_c IS NOT NULL AND wind_speed_kmh IS NOT NULL AS complete
FROM parsed
