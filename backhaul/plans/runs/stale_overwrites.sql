WITH publishes AS (
    SELECT request_id FROM named_files JOIN successful_requests USING (request_id)
    WHERE modified_at <= finished_at
        AND (feed = 'returns' OR file_id IN (SELECT file_id FROM order_feed))
    GROUP BY request_id
    HAVING count(*) = 2
),
inputs AS (
    SELECT *, max(modified_at) OVER (PARTITION BY feed ORDER BY finished_at, request_id) AS newest
    FROM named_files JOIN publishes USING (request_id) JOIN successful_requests USING (request_id)
)
SELECT request_id, feed, file_id, finished_at,
       lag(request_id) OVER history AS replaced_request_id,
       lag(file_id) OVER history AS replaced_file_id,
       (lag(epoch_us(modified_at)) OVER history - epoch_us(modified_at)) / 1e6 AS setback_seconds,
       lead(if(modified_at = newest, finished_at, NULL) IGNORE NULLS) OVER history AS stale_until
FROM inputs
WINDOW history AS (PARTITION BY feed ORDER BY finished_at, request_id)
QUALIFY setback_seconds > 0
