WITH matched AS (
    SELECT order_id, product_id, strftime(return_date, '%Y-%m') AS return_month, spelling AS reason
    FROM order_lines JOIN return_lines USING (order_id)
)
SELECT grouping(product_id, return_month, reason)::INTEGER AS rolled_up,
       product_id, return_month, reason, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM matched
GROUP BY CUBE (product_id, return_month, reason)
HAVING count(*) > 0
