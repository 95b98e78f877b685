SELECT order_id, order_date, count(*) AS line_count, sum(subtotal)::DECIMAL(18, 2) AS item_total
FROM order_item
GROUP BY ALL
