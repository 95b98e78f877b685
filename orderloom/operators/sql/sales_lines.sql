SELECT line.order_item_id, line.order_id, line.order_date, line.product_id, line.quantity, line.subtotal,
       line.order_date::DATE AS order_day, date_trunc('month', line.order_date)::DATE AS month_start,
       greatest(line.created_at, header.created_at) AS known_at,
       header.customer_id, header.status, product.seller_id, product.brand_id, product.category_id
FROM order_item AS line
JOIN shop_order AS header USING (order_id, order_date)
JOIN product USING (product_id)
