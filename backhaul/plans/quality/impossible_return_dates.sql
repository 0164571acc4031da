SELECT r.file_id, r.line_no, r.order_id, order_date, return_date,
       coalesce(return_date < order_date, false) AS before_order,
       return_date > r.landed_at::DATE AS after_landing
FROM return_lines r LEFT JOIN current_orders o ON o.order_id = r.order_id
WHERE before_order OR after_landing
