SELECT order_id, customer_id, product_id, order_date, count(r.file_id) AS return_rows,
       min(return_date) AS first_return_date,
       last(return_reason ORDER BY r.landed_at, r.file_id, r.line_no) AS last_reason
FROM current_orders LEFT JOIN return_lines r USING (order_id)
GROUP BY order_id, customer_id, product_id, order_date
