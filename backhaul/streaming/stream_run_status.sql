SELECT run_id, job_name, run_state, first_seen, observed_at AS last_seen, finished_at,
       coalesce(finished_at, observed_at) > first_seen + INTERVAL 30 MINUTES AS overran
FROM runs
