SELECT order_item_id, order_id, product_id, order_date, quantity, subtotal, status, customer_id,
       shop_customer.country AS customer_country, product_name, brand_name, seller_name, category.category_name,
       top.category_name AS root_category_name,
       coalesce(status IN ('PAID', 'SHIPPED', 'DELIVERED'), false) AS is_revenue
FROM order_item
LEFT JOIN shop_order USING (order_id, order_date)
LEFT JOIN shop_customer USING (customer_id)
LEFT JOIN product USING (product_id)
LEFT JOIN brand USING (brand_id)
LEFT JOIN seller USING (seller_id)
LEFT JOIN category USING (category_id)
LEFT JOIN category AS top ON top.category_id = coalesce(category.parent_category_id, category.category_id)
