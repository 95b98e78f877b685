SELECT * FROM shop_order UNION ALL BY NAME SELECT * FROM order_feed
