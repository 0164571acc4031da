WITH numbered AS (
    SELECT *, count(*) FILTER (outcome = 'success') OVER (
        PARTITION BY job_name ORDER BY observed_at DESC, poll_id DESC) AS stretch
    FROM runs
    WHERE outcome IS NOT NULL
)
SELECT first(run_id ORDER BY observed_at, poll_id) AS first_run_id, job_name,
       min(observed_at) AS started_at,
       max(observed_at) FILTER (outcome = 'failure') AS ended_at,
       count(*) FILTER (outcome = 'failure') AS n_runs,
       max(observed_at) FILTER (outcome = 'success') AS recovered_at
FROM numbered
GROUP BY job_name, stretch
HAVING n_runs >= 2
