SELECT coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month,
       count(*) AS n_rows,
       count(return_source) AS n_matched,
       max(greatest(order_landed_at, return_landed_at)) >= DATE '2024-12-01' AS rewritten
FROM traced_snapshot
GROUP BY order_month
