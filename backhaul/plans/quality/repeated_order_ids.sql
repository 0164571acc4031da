WITH repeated AS (
    SELECT order_id, count(*) AS order_rows, count(DISTINCT file_id) AS n_files,
           count(DISTINCT [customer_id, product_id, date_text]) AS n_variants,
           (SELECT count(*) FROM return_lines r WHERE r.order_id = o.order_id) AS return_rows
    FROM order_lines o
    WHERE order_id IS NOT NULL
    GROUP BY order_id
    HAVING count(*) > 1
)
SELECT *, order_rows * greatest(1, return_rows) AS snapshot_rows FROM repeated
