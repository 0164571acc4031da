SELECT feed, array_to_string(header, '|') AS layout, count(*) AS n_files,
       sum(len(records))::BIGINT AS n_records,
       min(uploaded_at) AS first_seen, max(uploaded_at) AS last_seen
FROM upload_files
WHERE len(header) > 0
GROUP BY feed, layout
