WITH starts AS (
    SELECT a.job_name, a.first_seen, count(*) AS running
    FROM runs a
    JOIN runs b ON b.job_name = a.job_name
        AND a.first_seen BETWEEN b.first_seen AND coalesce(b.finished_at, b.observed_at)
    GROUP BY a.run_id, a.job_name, a.first_seen
)
SELECT job_name, first_seen::DATE AS run_date, count(*) AS n_started,
       count(*) FILTER (running > 1) AS n_overlapping, max(running) AS peak_runs,
       first(first_seen ORDER BY running DESC, first_seen) AS peak_at
FROM starts
GROUP BY job_name, run_date
