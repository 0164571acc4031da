WITH sent_back AS (
    SELECT order_id, customer_id, product_id, min(return_date) AS return_date
    FROM current_orders JOIN return_lines USING (order_id)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND return_date IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, again.order_id AS next_order_id,
       (again.order_date - s.return_date)::INTEGER AS days_to_reorder
FROM sent_back s
LEFT JOIN current_orders again
    ON again.customer_id = s.customer_id AND again.product_id = s.product_id
    AND again.order_id <> s.order_id AND again.order_date - s.return_date BETWEEN 1 AND 30
QUALIFY row_number() OVER (PARTITION BY s.order_id ORDER BY again.order_date, again.order_id) = 1
