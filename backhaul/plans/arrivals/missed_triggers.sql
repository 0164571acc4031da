WITH named AS (
    SELECT 'orders' AS feed, bucket_orders AS bucket_name, key_orders AS object_key, requested_at
    FROM run_requests
    UNION ALL
    SELECT 'returns', bucket_returns, key_returns, requested_at FROM run_requests
),
noticed AS (
    SELECT file_id, count(DISTINCT notice_id) AS n_notices
    FROM deliveries LEFT JOIN arrival_notices USING (bucket_name, object_key)
    GROUP BY file_id
)
SELECT file_id, feed, n_notices, count(requested_at) AS n_requests,
       min(requested_at) AS first_requested_at,
       CASE WHEN n_requests > 0 THEN 'requested'
            WHEN n_notices > 0 THEN 'not_started' ELSE 'not_noticed' END AS status
FROM deliveries JOIN noticed USING (file_id) LEFT JOIN named USING (feed, bucket_name, object_key)
GROUP BY file_id, feed, n_notices
