WITH loosened AS (
    SELECT *, nullif(ltrim(translate(trim(order_id, ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0'), '') AS loose
    FROM feed_lines
)
SELECT r.file_id, r.line_no, r.order_id,
       CASE WHEN r.order_id IS NULL THEN 'no_id'
            WHEN count(o.order_id) > 0 THEN 'misspelt' ELSE 'unknown_order' END AS cause,
       count(DISTINCT o.order_id) AS n_candidates, min(o.order_id) AS suggested_order_id
FROM (SELECT * FROM loosened ANTI JOIN order_lines USING (order_id) WHERE feed = 'returns') r
LEFT JOIN loosened o ON o.feed = 'orders' AND o.loose = r.loose
GROUP BY r.file_id, r.line_no, r.order_id
