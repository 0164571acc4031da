WITH successes AS (
    SELECT request_id, finished_at,
           EXISTS (SELECT 1 FROM feed_files SEMI JOIN order_feed USING (file_id)
                   WHERE bucket_name = bucket_orders AND object_key = key_orders) AS wrote
    FROM run_requests JOIN successful_requests USING (request_id)
)
SELECT s.request_id, s.finished_at,
       live.request_id AS live_request_id, live.finished_at AS live_finished_at
FROM successes s LEFT JOIN successes live ON live.wrote AND live.finished_at <= s.finished_at
WHERE NOT s.wrote
QUALIFY row_number() OVER (
    PARTITION BY s.request_id ORDER BY live.finished_at DESC, live.request_id DESC) = 1
