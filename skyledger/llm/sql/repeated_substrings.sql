WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, encode(coalesce(text, '')) AS content FROM documents
), bytes AS (
    SELECT n, place, content[place:place] AS byte,
        if(place + 399 <= octet_length(content), md5_number(content[place:place + 399]), NULL) AS run
    FROM (SELECT n, content, unnest(range(1, octet_length(content) + 1)) AS place FROM texts)
), starts AS (
    SELECT n, place, byte, count(run) OVER (PARTITION BY run) > 1 AS repeated FROM bytes
), covered AS (
    SELECT n, place, byte,
        bool_or(repeated) OVER (along ROWS 399 PRECEDING) AS removed,
        bool_or(repeated) OVER (along ROWS BETWEEN 400 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM starts WINDOW along AS (PARTITION BY n ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN covered USING (n)
GROUP BY n, doc_id
