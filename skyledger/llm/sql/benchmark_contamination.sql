WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark)
), words AS (
    SELECT n, is_item, item_id, len(words) AS total, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), runs AS MATERIALIZED (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
), occurrences AS MATERIALIZED (
    SELECT doc.n, doc.place, item.n AS item_row, item.item_id, doc.place - item.place AS shift,
        least(item.total, 13) AS width
    FROM runs doc JOIN runs item ON doc.word = item.word AND starts_with(doc.run, item.run)
    WHERE NOT doc.is_item AND item.is_item AND item.place <= greatest(item.total - 12, 1)
), matches AS (
    -- Windows that follow each other in both texts are one match.
    SELECT n, count(*) + width - 1 AS length
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY n, item_row, shift ORDER BY place) AS gap
        FROM occurrences)
    GROUP BY n, item_row, shift, gap, width
), found AS (
    SELECT n, count(DISTINCT hit) AS hits, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT n, item_id, unnest(range(place, place + width)) AS hit FROM occurrences)
    GROUP BY n
)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(longest, 0) AS longest_match
FROM texts
LEFT JOIN found USING (n)
LEFT JOIN (SELECT n, max(length) AS longest FROM matches GROUP BY n) USING (n)
WHERE NOT is_item
