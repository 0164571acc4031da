WITH reuploads AS (
    SELECT file_id, batch_id,
           lag(file_id) OVER (PARTITION BY batch_id ORDER BY modified_at, object_key, file_id)
               AS previous_file_id
    FROM deliveries
    WHERE feed = 'orders' AND batch_id IS NOT NULL
    QUALIFY previous_file_id IS NOT NULL
),
contents AS (
    SELECT file_id, order_id, arg_max([customer_id, product_id, date_text], line_no) AS fields
    FROM order_lines
    WHERE order_id IS NOT NULL
    GROUP BY file_id, order_id
),
compared AS (
    SELECT file_id, newer.fields AS newer_fields, older.fields AS older_fields
    FROM contents newer
    FULL JOIN (
        SELECT r.file_id, c.order_id, c.fields
        FROM reuploads r JOIN contents c ON c.file_id = r.previous_file_id
    ) older USING (file_id, order_id)
)
SELECT file_id, batch_id, previous_file_id,
       count(newer_fields) FILTER (older_fields IS NULL) AS n_added,
       count(older_fields) FILTER (newer_fields IS NULL) AS n_dropped,
       count(newer_fields) FILTER (
           older_fields IS NOT NULL AND older_fields IS DISTINCT FROM newer_fields) AS n_changed,
       count(newer_fields) FILTER (older_fields IS NOT DISTINCT FROM newer_fields) AS n_same
FROM reuploads LEFT JOIN compared USING (file_id)
GROUP BY file_id, batch_id, previous_file_id
