SELECT notice_id, bucket_name, object_key, event_at, file_id, feed
FROM arrival_notices LEFT JOIN feed_files USING (bucket_name, object_key)
QUALIFY row_number() OVER (PARTITION BY notice_id, bucket_name, object_key, event_at
                           ORDER BY modified_at DESC, file_id DESC) = 1
