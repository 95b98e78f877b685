SELECT * FROM order_item UNION ALL BY NAME SELECT * FROM order_item_feed
