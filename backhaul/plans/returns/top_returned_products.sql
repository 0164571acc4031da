WITH matched AS (
    SELECT strftime(return_date, '%Y-%m') AS return_month, product_id, order_id, return_reason
    FROM current_orders JOIN return_lines USING (order_id)
    WHERE product_id IS NOT NULL AND return_date IS NOT NULL
),
ranked AS (
    SELECT return_month, product_id, count(DISTINCT order_id) AS n_returned,
           row_number() OVER (PARTITION BY return_month ORDER BY n_returned DESC, product_id)
               AS place
    FROM matched
    GROUP BY return_month, product_id
),
reasons AS (
    SELECT return_month, product_id, return_reason AS top_reason
    FROM matched
    WHERE return_reason IS NOT NULL
    GROUP BY return_month, product_id, return_reason
    QUALIFY row_number() OVER (PARTITION BY return_month, product_id
                               ORDER BY count(DISTINCT order_id) DESC, return_reason) = 1
)
SELECT return_month, place::INTEGER AS place, product_id, n_returned, top_reason
FROM ranked LEFT JOIN reasons USING (return_month, product_id)
WHERE place <= 10
