SELECT DISTINCT feed_id, order_id, nullif(concat_ws(',',
    if(order_id IS NOT NULL, NULL, 'order_id'),
    if(customer_id IN (SELECT customer_id FROM shop_customer), NULL, 'customer_id'),
    if(order_date IS NOT NULL, NULL, 'order_date'),
    if(status IN ('PLACED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED'), NULL, 'status'),
    if(total_amount >= 0, NULL, 'total_amount'),
    if(created_at >= coalesce(order_date, created_at), NULL, 'created_at')
), '') AS reject_reason
FROM order_feed
