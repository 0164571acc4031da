SELECT product_id, count(*) AS n_orders, count(*) FILTER (returned) AS n_returned,
       count(DISTINCT customer_id) AS n_customers, n_returned / n_orders AS return_rate
FROM current_orders
WHERE product_id IS NOT NULL
GROUP BY product_id
