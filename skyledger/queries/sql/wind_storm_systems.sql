-- uses: stored, places, distances
WITH RECURSIVE windy AS (
    SELECT row_number() OVER (ORDER BY date, city) AS node, location_id, city, date,
           max(wind_speed_kmh) AS wind
    FROM stored JOIN places USING (city)
    GROUP BY location_id, city, date
    HAVING wind >= 40
),
links AS (
    SELECT p.node AS a, q.node AS b
    FROM distances d JOIN windy p ON p.location_id = d.a JOIN windy q ON q.location_id = d.b
    WHERE metres <= 50000 AND abs(p.date - q.date) <= 1
),
reachable AS (
    SELECT a, b FROM links
    UNION
    SELECT reachable.a, links.b FROM reachable JOIN links ON links.a = reachable.b
)
SELECT min(date) AS start_date, arg_min(city, node) AS first_city, max(date) AS end_date,
       count(DISTINCT city) AS cities, count(*) AS city_days, max(wind) AS peak_wind_kmh
FROM windy JOIN (SELECT a AS node, min(b) AS system FROM reachable GROUP BY a) USING (node)
GROUP BY system
