SELECT feed, time_bucket(INTERVAL 6 HOURS, landed_at) - to_hours(back) AS window_start,
       window_start + INTERVAL 24 HOURS AS window_end, count(*) AS n_rows,
       count(*) - count(order_id) AS n_no_id, count(*) - count(event_date) AS n_no_date
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM feed_lines)
GROUP BY ALL
