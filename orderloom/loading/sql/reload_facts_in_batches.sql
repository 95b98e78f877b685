WITH reloaded AS (
    SELECT shop_order.order_date, coalesce(sum(subtotal), total_amount)::DECIMAL(18, 2) AS total
    FROM shop_order LEFT JOIN order_item USING (order_id)
    GROUP BY order_id, shop_order.order_date, total_amount
)
SELECT count(*) AS order_count, (SELECT count(*) FROM order_item) AS order_item_count,
       ${avg_items_per_order} AS avg_items_per_order,
       min(order_date) AS min_order_date, max(order_date) AS max_order_date,
       min(total) AS min_total, max(total) AS max_total, sum(total)::DECIMAL(18, 2) AS gross_value
FROM reloaded
