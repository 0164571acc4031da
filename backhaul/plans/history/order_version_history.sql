WITH states AS (
    SELECT *, {'customer': customer_id, 'product': product_id, 'day': order_date} AS state
    FROM order_lines
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, landed_at ORDER BY file_id DESC, line_no DESC) = 1
),
starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY landed_at)
)
SELECT order_id, (row_number() OVER history)::INTEGER AS version_no,
       customer_id, product_id, order_date, landed_at AS valid_from,
       lead(landed_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY order_id ORDER BY landed_at)
