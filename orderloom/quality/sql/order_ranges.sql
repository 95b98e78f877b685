SELECT min(order_date) AS min_order_date, max(order_date) AS max_order_date,
       min(total_amount)::DECIMAL(18, 2) AS min_total, max(total_amount)::DECIMAL(18, 2) AS max_total
FROM shop_order
