WITH steps AS (SELECT DISTINCT * FROM workflow_steps)
SELECT a.step_name, coalesce(b.step_name, '(none)') AS next_step, count(*) AS n_steps,
       count(DISTINCT a.request_id) AS n_executions, count(a.error_text) AS n_errors,
       avg(epoch_us(b.entered_at) - epoch_us(a.entered_at)) / 1e6 AS mean_seconds,
       max(epoch_us(b.entered_at) - epoch_us(a.entered_at)) / 1e6 AS max_seconds
FROM steps a LEFT JOIN steps b ON b.request_id = a.request_id AND b.step_no = a.step_no + 1
GROUP BY a.step_name, next_step
