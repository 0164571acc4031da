SELECT order_id, customer_id, product_id, order_date, file_id, landed_at,
       (SELECT min(landed_at) FROM order_lines l WHERE l.order_id = o.order_id) AS first_landed_at
FROM current_orders o
