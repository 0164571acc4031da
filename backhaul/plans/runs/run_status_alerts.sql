SELECT run_id, job_name, run_state, observed_at, outcome,
       CASE outcome WHEN 'failure' THEN 'High' END AS severity,
       'Glue Job ' || job_name || CASE outcome WHEN 'failure' THEN ' Failed' ELSE ' Succeeded' END
           AS subject,
       'The Glue job ''' || job_name || ''' with Run ID ''' || run_id || ''' '
           || CASE outcome WHEN 'failure' THEN 'has failed or stopped with status: ' || run_state
              ELSE 'completed successfully' END || '.' AS message
FROM runs
WHERE outcome IS NOT NULL
