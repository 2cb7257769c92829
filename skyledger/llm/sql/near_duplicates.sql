WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT n, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT n, string_agg(word, ' ') OVER (
        PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(total - 4, 1)
), sizes AS MATERIALIZED (
    SELECT n, doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (n) GROUP BY ALL
), intersections AS (
    SELECT a.n AS ours, b.n AS theirs, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.doc_id AS member, b.doc_id AS neighbour
    FROM intersections JOIN sizes a ON a.n = ours JOIN sizes b ON b.n = theirs
    WHERE 100 * common >= 75 * (a.size + b.size - common)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, neighbour FROM reached JOIN links USING (member)
)
SELECT doc_id, size AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sizes
LEFT JOIN (SELECT doc_id, min(member) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
