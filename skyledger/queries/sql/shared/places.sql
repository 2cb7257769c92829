-- Each city's first listing with possible coordinates.
SELECT location_id, name AS city, latitude, longitude
FROM locations
WHERE name IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY row_number() OVER (PARTITION BY name ORDER BY location_id) = 1
