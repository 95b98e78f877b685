WITH appended AS (
    SELECT order_id, subtotal
    FROM ${well_formed_line_messages}
    SEMI JOIN ${stored_and_incoming_orders} USING (order_id, order_date)
    ANTI JOIN order_item USING (order_item_id)
    QUALIFY order_item_id IS NULL OR feed_id = min(feed_id) OVER (PARTITION BY order_item_id)
)
SELECT order_id, count(*) FILTER (is_new) AS lines_added, count(*) AS line_count,
       sum(subtotal)::DECIMAL(18, 2) AS total_amount
FROM (SELECT *, true AS is_new FROM appended UNION ALL SELECT order_id, subtotal, false FROM order_item)
GROUP BY order_id
HAVING lines_added > 0
