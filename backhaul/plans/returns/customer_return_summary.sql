SELECT customer_id, count(*) AS n_orders, count(*) FILTER (returned) AS n_returned,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       sum(rate) AS expected_returns, n_returned / nullif(expected_returns, 0) AS return_lift
FROM (SELECT *, avg(returned::INTEGER) OVER (PARTITION BY product_id) AS rate FROM current_orders)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
