SELECT feed, file_id, bucket_name, object_key, modified_at,
       (SELECT count(*) FROM deliveries other WHERE other.feed = d.feed) AS n_files,
       row_number() OVER (ORDER BY modified_at DESC, object_key DESC, file_id DESC) = 1
           AS newest_overall
FROM deliveries d
WHERE newest_of_feed
