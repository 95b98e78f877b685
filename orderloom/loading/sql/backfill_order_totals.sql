SELECT shop_order.* REPLACE (coalesce(try_cast(line_sum AS DECIMAL(12, 2)), total_amount) AS total_amount),
       shop_order.total_amount AS previous_total
FROM shop_order
LEFT JOIN (SELECT order_id, sum(subtotal) AS line_sum FROM order_item GROUP BY ALL) USING (order_id)
