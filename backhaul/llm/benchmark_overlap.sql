WITH worded AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, text, true AS is_document FROM documents
        UNION ALL
        SELECT item_id, text, false FROM benchmark
    )
),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([words[i:i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS run
    FROM worded
    WHERE NOT is_document AND len(words) > 0
),
runs AS (
    SELECT id, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([words[i:i + width - 1] FOR i IN generate_series(1, len(words) - width + 1)]) AS run
    FROM worded, (SELECT DISTINCT width FROM windows)
    WHERE is_document
),
hits AS (
    SELECT id, item_id::TEXT AS item, unnest(range(start, start + width)) AS position
    FROM runs JOIN windows USING (run)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT position) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE is_document
GROUP BY id
