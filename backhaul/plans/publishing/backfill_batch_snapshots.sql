SELECT a.batch_id, o.order_id, o.customer_id, o.product_id, o.order_date, 'orders' AS order_source,
       r.return_reason, r.return_date,
       CASE WHEN r.file_id IS NOT NULL THEN 'returns' END AS return_source
FROM deliveries a
JOIN deliveries b ON b.batch_id = a.batch_id AND b.feed = 'returns' AND b.newest_of_batch
JOIN order_lines o ON o.file_id = a.file_id
LEFT JOIN return_lines r ON r.file_id = b.file_id AND r.order_id = o.order_id
WHERE a.feed = 'orders' AND a.newest_of_batch
