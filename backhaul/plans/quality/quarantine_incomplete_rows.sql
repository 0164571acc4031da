SELECT feed, file_id, line_no,
       concat_ws(',',
           CASE WHEN order_id IS NULL THEN 'order_id' END,
           CASE WHEN feed = 'orders' AND customer_id IS NULL THEN 'customer_id' END,
           CASE WHEN feed = 'orders' AND date_text IS NULL THEN 'order_date' END,
           CASE WHEN feed = 'returns' AND return_reason IS NULL THEN 'return_reason' END,
           CASE WHEN feed = 'returns' AND date_text IS NULL THEN 'return_date' END
       ) AS missing_fields
FROM feed_lines
WHERE missing_fields <> ''
