-- uses: stored
-- DuckDB lower-cases letter by letter, so the one letter that expands is spelt out first.
WITH placed AS (
    SELECT *,
           trim(replace(nfc_normalize(lower(replace(city, 'İ', 'i' || chr(775)))), '_', ' '), ' ')
               AS place
    FROM stored
)
SELECT id, arg_min(placed.city, id) OVER (PARTITION BY place) AS city,
       placed.* EXCLUDE (id, city, date, month, exact_c, nano_c, place),
       placed.city AS stored_city
FROM placed
QUALIFY id = min(id) OVER (PARTITION BY place, timestamp)
