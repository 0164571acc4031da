-- The JSON payload is left out, since only its content is fixed and not its formatting.
WITH endings AS (
    SELECT request_id, entered_at AS notified_at, step_name = 'notify_failure' AS failed
    FROM workflow_steps
    WHERE step_name IN ('notify_success', 'notify_failure')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY step_no DESC) = 1
),
last_errors AS (
    SELECT * FROM workflow_steps
    WHERE error_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY step_no DESC) = 1
)
SELECT e.request_id, notified_at,
       CASE WHEN failed THEN 'ETL pipeline failed' ELSE 'ETL pipeline completed successfully' END
           AS message,
       CASE WHEN failed THEN 'High' END AS severity,
       x.step_name AS failed_step, x.error_text,
       (SELECT run_state FROM run_polls p
        WHERE p.request_id = e.request_id AND p.observed_at <= notified_at
        ORDER BY observed_at DESC, poll_id DESC LIMIT 1) AS job_state,
       key_orders, key_returns
FROM endings e
LEFT JOIN last_errors x ON x.request_id = e.request_id AND failed
LEFT JOIN run_requests r ON r.request_id = e.request_id
