SELECT job_name, first_seen::DATE AS run_date, count(*) AS n_runs,
       count(*) FILTER (outcome = 'success') AS n_succeeded,
       count(*) FILTER (outcome = 'failure') AS n_failed,
       count(*) FILTER (outcome IS NULL) AS n_open,
       list(took ORDER BY took NULLS LAST)[ceil(count(took) / 2)::BIGINT] AS p50_seconds,
       max(took) AS max_seconds
FROM (SELECT *, (epoch_us(finished_at) - epoch_us(first_seen)) / 1e6 AS took FROM runs)
GROUP BY job_name, run_date
