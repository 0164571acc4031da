-- Terms that the SQL statements of several jobs have in common.
WITH order_lines AS (
    SELECT file_id, line_no, landed_at,
           nullif(order_id, '') AS order_id,
           nullif(customer_id, '') AS customer_id,
           nullif(product_id, '') AS product_id,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
                THEN try_cast(order_date AS DATE) END AS order_date,
           nullif(order_feed.order_date, '') AS date_text
    FROM order_feed
),
return_lines AS (
    SELECT file_id, line_no, landed_at,
           nullif(order_id, '') AS order_id,
           nullif(return_reason, '') AS return_reason,
           CASE WHEN regexp_full_match(return_date, '\d{4}-\d\d-\d\d') AND return_date >= '0001'
                THEN try_cast(return_date AS DATE) END AS return_date,
           nullif(return_feed.return_date, '') AS date_text,
           nullif(regexp_replace(trim(translate(return_feed.return_reason,
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '), ' +', ' ', 'g'),
               '') AS spelling
    FROM return_feed
),
feed_lines AS (
    SELECT 'orders' AS feed, * RENAME (order_date AS event_date) FROM order_lines
    UNION ALL BY NAME
    SELECT 'returns' AS feed, * RENAME (return_date AS event_date) FROM return_lines
),
traced_snapshot AS (
    SELECT o.order_id, o.customer_id, o.product_id, o.order_date, 'orders' AS order_source,
           r.return_reason, r.return_date,
           CASE WHEN r.file_id IS NOT NULL THEN 'returns' END AS return_source,
           o.landed_at AS order_landed_at, r.landed_at AS return_landed_at
    FROM order_lines o LEFT JOIN return_lines r ON o.order_id = r.order_id
),
snapshot AS (
    SELECT * EXCLUDE (order_landed_at, return_landed_at) FROM traced_snapshot
),
current_orders AS (
    SELECT *, order_id IN (SELECT order_id FROM return_lines WHERE order_id IS NOT NULL) AS returned
    FROM order_lines
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
),
deliveries AS (
    SELECT *,
           row_number() OVER (PARTITION BY feed
               ORDER BY modified_at DESC, object_key DESC, file_id DESC) = 1 AS newest_of_feed,
           row_number() OVER (PARTITION BY feed, batch_id
               ORDER BY modified_at DESC, object_key DESC, file_id DESC) = 1 AS newest_of_batch
    FROM feed_files
    WHERE feed IN ('orders', 'returns') AND starts_with(object_key, feed) AND size_bytes > 0
),
newest_pair_snapshot AS (
    SELECT o.order_id, o.customer_id, o.product_id, o.order_date, 'orders' AS order_source,
           r.return_reason, r.return_date,
           CASE WHEN r.file_id IS NOT NULL THEN 'returns' END AS return_source
    FROM deliveries a
    JOIN deliveries b ON b.feed = 'returns' AND b.newest_of_feed
    JOIN order_lines o ON o.file_id = a.file_id
    LEFT JOIN return_lines r ON r.file_id = b.file_id AND r.order_id = o.order_id
    WHERE a.feed = 'orders' AND a.newest_of_feed
),
polls AS (
    SELECT poll_id, job_name, run_state, observed_at,
           coalesce(nullif(run_id, ''), nullif(alt_run_id, '')) AS run,
           CASE WHEN run_state = 'SUCCEEDED' THEN 'success'
                WHEN run_state IN ('FAILED', 'STOPPED') THEN 'failure' END AS outcome
    FROM run_polls
    WHERE run IS NOT NULL
),
runs AS (
    SELECT * RENAME (run AS run_id),
           min(observed_at) OVER (PARTITION BY run) AS first_seen,
           min(observed_at) FILTER (outcome IS NOT NULL) OVER (PARTITION BY run) AS finished_at
    FROM polls
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY observed_at DESC, poll_id DESC) = 1
),
successful_requests AS (
    SELECT request_id, observed_at AS finished_at FROM run_polls
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY observed_at DESC, poll_id DESC) = 1
        AND run_state = 'SUCCEEDED'
),
named_files AS (
    SELECT request_id, feed, file_id, modified_at
    FROM (
        SELECT request_id, unnest(['orders', 'returns']) AS feed,
               unnest([bucket_orders, bucket_returns]) AS bucket_name,
               unnest([key_orders, key_returns]) AS object_key
        FROM run_requests
    ) JOIN feed_files USING (feed, bucket_name, object_key)
    WHERE size_bytes > 0
    QUALIFY row_number() OVER (
        PARTITION BY request_id, feed ORDER BY modified_at DESC, file_id DESC) = 1
),
upload_texts AS (
    SELECT upload_id, uploaded_at, 'orders' AS feed, orders_csv AS text FROM csv_uploads
    UNION ALL
    SELECT upload_id, uploaded_at, 'returns', returns_csv FROM csv_uploads
),
upload_files AS (
    SELECT upload_id, uploaded_at, feed, coalesce(parsed[1], []) AS header, parsed[2:] AS records
    FROM (
        SELECT *, [
            [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
             FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
            FOR line IN regexp_split_to_array(regexp_replace(text, '^\x{FEFF}', ''), '\r?\n')
            IF line <> ''] AS parsed
        FROM upload_texts
    )
),
upload_records AS (
    SELECT *,
           nullif(fields[list_position(header, 'Order ID')], '') AS order_id,
           nullif(fields[list_position(header, 'Customer ID')], '') AS customer_id,
           nullif(fields[list_position(header, 'Product ID')], '') AS product_id,
           nullif(fields[list_position(header, 'Order Date')], '') AS order_date,
           nullif(fields[list_position(header, 'Return Reason')], '') AS return_reason,
           nullif(fields[list_position(header, 'Return Date')], '') AS return_date
    FROM (
        SELECT upload_id, feed, header, unnest(records) AS fields,
               generate_subscripts(records, 1) AS record_no
        FROM upload_files
    )
),
upload_verdicts AS (
    SELECT upload_id,
           CASE WHEN len(orders_lack) > 0 THEN 'orders_missing'
                WHEN len(returns_lack) > 0 THEN 'returns_missing'
                WHEN len(shared) > 0 THEN 'clash' ELSE 'ok' END AS status,
           CASE status WHEN 'orders_missing' THEN orders_lack
                WHEN 'returns_missing' THEN returns_lack WHEN 'clash' THEN shared END AS names
    FROM (
        SELECT o.upload_id,
               [name FOR name IN ['Customer ID', 'Order Date', 'Order ID']
                IF NOT list_contains(o.header, name)] AS orders_lack,
               [name FOR name IN ['Order ID', 'Return Date', 'Return Reason']
                IF NOT list_contains(r.header, name)] AS returns_lack,
               [name FOR name IN list_sort(list_distinct(o.header))
                IF name <> 'Order ID' AND list_contains(r.header, name)] AS shared
        FROM upload_files o JOIN upload_files r USING (upload_id)
        WHERE o.feed = 'orders' AND r.feed = 'returns'
    )
)
