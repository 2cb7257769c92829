WITH captures AS (
    SELECT page_id, url, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
        strlen(payload) >= 1000 AND page_id < original AS revisit
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(revisit, 'revisit', 'response') AS record_type, if(revisit, original, NULL) AS refers_to,
    if(url <> '', array_to_string([
        if(regexp_matches(symbol, '[\x00-\x20\x7F]'), '%' || hex(symbol), symbol)
        FOR symbol IN regexp_extract_all(url, '(?s).')], ''), 'about:blank') AS url
FROM captures
