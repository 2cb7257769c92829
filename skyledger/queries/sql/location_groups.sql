-- uses: distances
WITH RECURSIVE links AS (SELECT a, b FROM distances WHERE metres <= 20000),
reachable AS (
    SELECT a, b FROM links
    UNION
    SELECT reachable.a, links.b FROM reachable JOIN links ON links.a = reachable.b
)
SELECT location_id, name, min(b) AS group_id, count(*) AS group_size
FROM locations JOIN reachable ON a = location_id
GROUP BY location_id, name
