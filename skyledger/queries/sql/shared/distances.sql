-- The haversine distance in metres between any two listings on the globe.
SELECT a.location_id AS a, b.location_id AS b,
       round(2 * 6371000 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ** 2)))) AS metres
FROM locations a, locations b
WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
  AND abs(b.latitude) <= 90 AND abs(b.longitude) <= 180
