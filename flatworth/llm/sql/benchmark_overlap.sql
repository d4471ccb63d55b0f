-- The words of each document inside a benchmark window, by joining all runs of words of both tables.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest(list_transform(range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT document.id, item.id::VARCHAR AS item_id, unnest(range(document.place, document.place + document.width)) AS place
    FROM runs document JOIN runs item USING (phrase)
    WHERE item.is_item AND NOT document.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
