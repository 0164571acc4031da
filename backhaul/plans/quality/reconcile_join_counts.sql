SELECT (SELECT count(*) FROM order_lines) AS order_rows,
       (SELECT count(*) FROM return_lines) AS return_rows,
       (SELECT count(*) FROM snapshot) AS snapshot_rows,
       (SELECT count(return_source) FROM snapshot) AS matched_rows,
       (SELECT count(*) FROM order_lines WHERE order_id IS NULL) AS orders_no_id,
       (SELECT count(order_id) FROM order_lines ANTI JOIN return_lines USING (order_id))
           AS orders_unmatched,
       (SELECT count(*) FROM order_lines SEMI JOIN return_lines USING (order_id)) AS orders_matched,
       (SELECT count(*) FROM return_lines WHERE order_id IS NULL) AS returns_no_id,
       (SELECT count(order_id) FROM return_lines ANTI JOIN order_lines USING (order_id))
           AS returns_unmatched,
       (SELECT count(*) FROM return_lines SEMI JOIN order_lines USING (order_id)) AS returns_matched
