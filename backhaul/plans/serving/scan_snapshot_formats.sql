SELECT unnest(['parquet', 'json', 'csv', 'orc']) AS file_format, return_reason,
       count(*) AS n_rows, count(return_source) AS n_matched,
       count(DISTINCT customer_id) AS n_customers,
       min(order_date) AS first_order_date, max(return_date) AS last_return_date
FROM snapshot
GROUP BY return_reason
