SELECT * EXCLUDE (created_at) FROM shop_order ORDER BY total_amount DESC, order_id LIMIT 1
