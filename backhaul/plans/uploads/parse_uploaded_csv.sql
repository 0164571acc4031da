SELECT upload_id, feed, record_no,
       CASE WHEN len(fields) < len(header) THEN 'short'
            WHEN len(fields) > len(header) THEN 'long' ELSE 'ok' END AS record_shape,
       order_id, customer_id, product_id, order_date, return_reason, return_date
FROM upload_records
