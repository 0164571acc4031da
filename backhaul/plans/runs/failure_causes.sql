WITH last_errors AS (
    SELECT coalesce(nullif(run_id, ''), nullif(alt_run_id, '')) AS run,
           last(error_text ORDER BY observed_at, poll_id) AS error_text
    FROM run_polls
    WHERE error_text <> ''
    GROUP BY run
),
failures AS (
    SELECT runs.*,
           regexp_replace(error_text, '\n[ \t][^\n]*', '', 'g') AS unindented,
           regexp_replace(unindented, '\w*\d\w*', '#', 'g') AS masked,
           nullif(trim(regexp_replace(masked, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS signature
    FROM runs LEFT JOIN last_errors ON run = run_id
    WHERE outcome = 'failure'
)
SELECT job_name, coalesce(signature, '(no error text)') AS cause, count(*) AS n_runs,
       count(DISTINCT observed_at::DATE) AS n_days,
       min(observed_at) AS first_failed_at, max(observed_at) AS last_failed_at,
       last(run_id ORDER BY observed_at, poll_id) AS last_run_id
FROM failures
GROUP BY job_name, cause
