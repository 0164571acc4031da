WITH signed AS (
    SELECT * EXCLUDE (order_source), 1 AS sign FROM snapshot
    UNION ALL
    SELECT o.order_id, customer_id, product_id, order_date, return_reason, return_date,
           CASE WHEN r.file_id IS NOT NULL THEN 'returns' END, -1
    FROM order_lines o
    LEFT JOIN return_lines r ON r.order_id = o.order_id AND r.landed_at < DATE '2024-12-01'
    WHERE o.landed_at < DATE '2024-12-01'
)
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS row_change
FROM signed
GROUP BY ALL
HAVING row_change <> 0
