SELECT r.file_id AS return_file_id, r.line_no AS return_line_no,
       o.file_id AS order_file_id, o.line_no AS order_line_no,
       order_id, customer_id, product_id, return_reason, return_date
FROM return_lines r JOIN order_lines o USING (order_id)
WHERE r.landed_at BETWEEN o.landed_at - INTERVAL 24 HOURS AND o.landed_at + INTERVAL 60 DAYS
