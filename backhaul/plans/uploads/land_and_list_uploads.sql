SELECT feed, feed || strftime(uploaded_at, '_%Y%m%d_%H%M%S.csv') AS object_key,
       strlen(text) AS size_bytes
FROM upload_texts
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
    AND size_bytes > 0
