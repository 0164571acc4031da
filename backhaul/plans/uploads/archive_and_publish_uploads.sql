WITH sizes AS (
    SELECT o.upload_id, count(*) AS n_rows
    FROM upload_records o
    LEFT JOIN upload_records r
        ON r.upload_id = o.upload_id AND r.feed = 'returns' AND r.order_id = o.order_id
    WHERE o.feed = 'orders'
    GROUP BY o.upload_id
),
judged AS (
    SELECT *, CASE WHEN status <> 'ok' THEN 'refused'
                   WHEN n_rows IS NULL THEN 'empty' ELSE 'written' END AS outcome
    FROM csv_uploads JOIN upload_verdicts USING (upload_id) LEFT JOIN sizes USING (upload_id)
)
SELECT upload_id, sha256(orders_csv) AS orders_sha256, sha256(returns_csv) AS returns_sha256, outcome,
       last_value(if(outcome = 'written', upload_id, NULL) IGNORE NULLS) OVER so_far AS live_upload_id,
       last_value(if(outcome = 'written', n_rows, NULL) IGNORE NULLS) OVER so_far AS live_rows
FROM judged
WINDOW so_far AS (ORDER BY uploaded_at, upload_id)
