WITH files AS (
    SELECT feed, file_id, min(landed_at) AS landed_at, count(*) AS n_rows,
           list_sort(list([order_id, customer_id, product_id, return_reason, date_text])) AS content
    FROM feed_lines
    GROUP BY feed, file_id
)
SELECT feed, file_id,
       first_value(file_id) OVER (PARTITION BY feed, content ORDER BY landed_at, file_id)
           AS original_file_id,
       n_rows
FROM files
QUALIFY original_file_id <> file_id
