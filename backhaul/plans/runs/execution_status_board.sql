WITH progress AS (
    SELECT request_id, last(step_name ORDER BY step_no) AS last_step,
           last(entered_at ORDER BY step_no) AS last_step_at,
           (epoch_us(max(entered_at)) - epoch_us(min(entered_at))) / 1e6 AS elapsed_seconds,
           count(DISTINCT step_no) FILTER (step_name = 'wait_files') AS file_waits,
           count(DISTINCT step_no) FILTER (step_name = 'wait_job') AS job_waits,
           last(step_name ORDER BY step_no)
               FILTER (step_name IN ('notify_success', 'notify_failure')) AS ending
    FROM run_requests FULL JOIN workflow_steps USING (request_id)
    GROUP BY request_id
),
job_states AS (
    SELECT request_id, last(run_state ORDER BY observed_at, poll_id) AS job_state
    FROM run_polls WHERE run_state IS NOT NULL
    GROUP BY request_id
)
SELECT request_id,
       CASE WHEN last_step IS NULL THEN 'not_started'
            WHEN ending = 'notify_success' THEN 'succeeded'
            WHEN ending = 'notify_failure' THEN 'failed'
            WHEN job_state IN ('STOPPED', 'TIMEOUT') THEN 'stuck'
            WHEN job_state IN ('SUCCEEDED', 'FAILED') THEN 'unreported'
            ELSE 'running' END AS status,
       last_step, last_step_at, elapsed_seconds, file_waits, job_waits, job_state
FROM progress LEFT JOIN job_states USING (request_id)
