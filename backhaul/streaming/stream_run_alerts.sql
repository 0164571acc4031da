SELECT DISTINCT job_name, run AS run_id, outcome,
       CASE outcome WHEN 'failure' THEN 'High' END AS severity,
       'Glue Job ' || job_name || CASE outcome WHEN 'failure' THEN ' Failed' ELSE ' Succeeded' END
           AS subject
FROM polls
WHERE outcome IS NOT NULL
