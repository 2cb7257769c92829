WITH slugged AS (SELECT *, replace(lower(name), ' ', '_') AS slug FROM locations)
SELECT location_id, name, slug,
       name IS NULL OR trim(name, ' ') = '' AS missing_name,
       (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE AS bad_coordinates,
       EXISTS (FROM slugged o WHERE o.name = l.name AND o.location_id < l.location_id) AS repeated_name,
       EXISTS (FROM slugged o WHERE o.slug = l.slug AND o.name <> l.name) AS slug_clash
FROM slugged l
