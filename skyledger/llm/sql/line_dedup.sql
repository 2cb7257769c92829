WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, dense_rank() OVER (ORDER BY doc_id, text) AS document, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normalised
    FROM (
        SELECT n, document, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM texts)
), common AS (
    SELECT normalised, count(DISTINCT document) AS found_in
    FROM lines WHERE normalised <> '' GROUP BY normalised HAVING found_in >= 10
)
SELECT doc_id, count(*) AS n_lines, count(found_in) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (found_in IS NULL), ''))
        AS kept_sha256
FROM lines LEFT JOIN common USING (normalised)
GROUP BY n, doc_id
