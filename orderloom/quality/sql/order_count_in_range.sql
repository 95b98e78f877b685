SELECT count(*) FILTER (strftime(order_date, '%Y-%m') = '2025-03') AS order_count FROM shop_order
