WITH names(feed, column_name) AS (
    VALUES ('orders', 'order_id'), ('orders', 'customer_id'), ('orders', 'product_id'),
           ('orders', 'order_date'), ('returns', 'order_id'), ('returns', 'return_reason'),
           ('returns', 'return_date')
),
cells AS (
    SELECT 'orders' AS feed, column_name, cell FROM order_feed
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (order_id, customer_id, product_id, order_date))
    UNION ALL
    SELECT 'returns', column_name, cell FROM return_feed
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (order_id, return_reason, return_date))
),
counted AS (
    SELECT feed, column_name, cell, nullif(cell, '') AS filled, count(*) AS n
    FROM cells
    GROUP BY ALL
)
SELECT feed, column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (cell = ''), 0)::BIGINT AS n_empty,
       count(filled) AS n_distinct,
       min(length(filled))::INTEGER AS min_length, max(length(filled))::INTEGER AS max_length,
       first(filled ORDER BY n DESC, filled) FILTER (filled IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (filled IS NOT NULL), 0) AS top_rows
FROM names LEFT JOIN counted USING (feed, column_name)
GROUP BY feed, column_name
