WITH requests AS (
    SELECT q.request_id, a.file_id AS orders_file, b.file_id AS returns_file,
           nullif(concat_ws(',',
               CASE WHEN coalesce(bucket_orders, '') = '' THEN 'bucket_orders' END,
               CASE WHEN coalesce(bucket_returns, '') = '' THEN 'bucket_returns' END,
               CASE WHEN coalesce(key_orders, '') = '' THEN 'key_orders' END,
               CASE WHEN coalesce(key_returns, '') = '' THEN 'key_returns' END
           ), '') AS missing_fields
    FROM run_requests q
    LEFT JOIN named_files a ON a.request_id = q.request_id AND a.feed = 'orders'
    LEFT JOIN named_files b ON b.request_id = q.request_id AND b.feed = 'returns'
),
joined AS (
    SELECT request_id, count(*) AS joined_rows, count(r.file_id) AS matched_rows
    FROM requests
    JOIN order_lines o ON o.file_id = orders_file
    LEFT JOIN return_lines r ON r.file_id = returns_file AND r.order_id = o.order_id
    WHERE missing_fields IS NULL AND returns_file IS NOT NULL
    GROUP BY request_id
)
SELECT request_id,
       CASE WHEN missing_fields IS NULL THEN 200 ELSE 400 END AS status_code,
       missing_fields,
       CASE WHEN missing_fields IS NOT NULL THEN 'rejected'
            WHEN orders_file IS NULL OR returns_file IS NULL THEN 'no_input'
            WHEN joined.joined_rows IS NULL THEN 'empty' ELSE 'written' END AS outcome,
       coalesce(joined.joined_rows, 0) AS joined_rows,
       coalesce(joined.matched_rows, 0) AS matched_rows
FROM requests LEFT JOIN joined USING (request_id)
