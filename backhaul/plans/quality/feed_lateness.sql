WITH lags AS (
    SELECT feed, event_date, (min(landed_at)::DATE - event_date)::INTEGER AS days
    FROM feed_lines
    WHERE order_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY feed, order_id, event_date
)
SELECT feed, strftime(event_date, '%Y-%m') AS event_month, count(*) AS n_events,
       count(*) FILTER (days > 7) AS n_late,
       list(days ORDER BY days)[ceil(0.5 * count(*))::BIGINT] AS p50_days,
       list(days ORDER BY days)[ceil(0.99 * count(*))::BIGINT] AS p99_days,
       max(days) AS max_days
FROM lags
GROUP BY feed, event_month
