SELECT DISTINCT * FROM order_feed
WHERE order_id IS NOT NULL AND status IN ('PLACED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
