WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 12, 1) + 1), lambda i: array_to_string(words[i:i + 12], ' '))) AS phrase
    FROM worded WHERE doc_id IS NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM worded JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM phrases JOIN windows USING (phrase, width)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN totals USING (doc_id) WHERE doc_id IS NOT NULL
