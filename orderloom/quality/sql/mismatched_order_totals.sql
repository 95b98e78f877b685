SELECT order_id, order_date, total_amount, line_count, item_total,
       (total_amount - item_total)::DECIMAL(18, 2) AS difference
FROM shop_order JOIN ${lines_per_order} USING (order_id, order_date)
WHERE difference <> 0
