SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) AS ordinal,
       unnest(['order_id', 'Customer ID', 'Product ID', 'order_date', 'order_source',
               'Return Reason', 'return_date', 'return_source', 'processing_timestamp'])
           AS column_name,
       unnest(['string', 'string', 'string', 'date', 'string',
               'string', 'date', 'string', 'timestamp']) AS data_type,
       count(*) AS n_rows,
       unnest([count(order_id), count(customer_id), count(product_id), count(order_date), count(*),
               count(return_reason), count(return_date), count(return_source), count(*)])
           AS n_filled
FROM snapshot
