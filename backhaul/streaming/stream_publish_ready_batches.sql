WITH decisions AS (
    SELECT batch_id, min(modified_at) FILTER (feed = 'orders') AS orders_at,
           min(modified_at) FILTER (feed = 'returns') AS returns_at,
           if(abs(epoch_us(orders_at) - epoch_us(returns_at)) <= 150000000, 'ready', 'timed_out')
               AS status,
           if(status = 'ready', greatest(orders_at, returns_at),
              min(modified_at) + INTERVAL 150 SECONDS) AS decided_at
    FROM deliveries
    WHERE batch_id IS NOT NULL
    GROUP BY batch_id
),
chosen AS (
    SELECT batch_id, status, decided_at, feed, file_id
    FROM decisions JOIN deliveries USING (batch_id)
    WHERE status = 'ready' AND modified_at <= decided_at
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, feed ORDER BY modified_at DESC, object_key DESC, file_id DESC) = 1
)
SELECT a.batch_id, a.status, a.decided_at, o.order_id, o.customer_id, o.product_id, o.order_date,
       'orders' AS order_source, r.return_reason, r.return_date,
       CASE WHEN r.file_id IS NOT NULL THEN 'returns' END AS return_source
FROM chosen a
JOIN chosen b ON b.batch_id = a.batch_id AND a.feed = 'orders' AND b.feed = 'returns'
JOIN order_lines o ON o.file_id = a.file_id
LEFT JOIN return_lines r ON r.file_id = b.file_id AND r.order_id = o.order_id
UNION ALL BY NAME
SELECT batch_id, status, decided_at FROM decisions WHERE status = 'timed_out'
