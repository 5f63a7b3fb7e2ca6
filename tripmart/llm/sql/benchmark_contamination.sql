-- Per document, the words that lie in a window of the benchmark, found by comparing all windows.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), true, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items
), document_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded JOIN (SELECT DISTINCT size FROM items) ON size <= len(words)
    WHERE NOT is_item
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM document_windows JOIN item_windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
