WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
item_starts AS (
    SELECT id, words, least(len(words), 10) AS width, unnest(range(1, greatest(len(words) - 8, 2))) AS start
    FROM split WHERE is_item AND len(words) > 0
),
item_windows AS (SELECT id AS item_id, array_to_string(words[start:start + width - 1], ' ') AS run FROM item_starts),
document_words AS (
    SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM split WHERE NOT is_item
),
ahead AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words,
           unnest((SELECT list(DISTINCT width) FROM item_starts)) AS width
    FROM document_words
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(start, start + width)) AS place
    FROM ahead JOIN item_windows ON run = array_to_string(words[1:width], ' ')
    WHERE len(words) >= width
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found ON id = doc_id
WHERE NOT is_item
