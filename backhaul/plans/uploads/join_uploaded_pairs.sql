SELECT o.upload_id, o.order_id, o.customer_id, o.product_id,
       CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d\d-\d\d') AND o.order_date >= '0001'
            THEN try_cast(o.order_date AS DATE) END AS order_date,
       'orders' AS order_source,
       r.return_reason,
       CASE WHEN regexp_full_match(r.return_date, '\d{4}-\d\d-\d\d') AND r.return_date >= '0001'
            THEN try_cast(r.return_date AS DATE) END AS return_date,
       r.feed AS return_source
FROM upload_verdicts v
JOIN upload_records o ON o.upload_id = v.upload_id AND o.feed = 'orders'
LEFT JOIN upload_records r
    ON r.upload_id = o.upload_id AND r.feed = 'returns' AND r.order_id = o.order_id
WHERE v.status = 'ok'
