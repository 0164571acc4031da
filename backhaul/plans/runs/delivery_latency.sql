SELECT file_id, d.feed, d.modified_at, count(n.request_id) AS n_requests,
       count(finished_at) AS n_succeeded, min(finished_at) AS processed_at,
       (epoch_us(processed_at) - epoch_us(d.modified_at)) / 1e6 AS delay_seconds
FROM deliveries d
LEFT JOIN named_files n USING (file_id)
LEFT JOIN successful_requests s ON s.request_id = n.request_id AND finished_at >= d.modified_at
GROUP BY file_id, d.feed, d.modified_at
