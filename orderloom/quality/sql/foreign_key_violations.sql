WITH all_orders AS ${stored_and_incoming_orders},
all_lines AS ${stored_and_incoming_lines}
SELECT 'category_parent' AS rule, count(parent_category_id) AS violations
FROM category ANTI JOIN (SELECT category_id AS parent_category_id FROM category) USING (parent_category_id)
UNION ALL SELECT 'product_category', count(category_id) FROM product ANTI JOIN category USING (category_id)
UNION ALL SELECT 'product_brand', count(brand_id) FROM product ANTI JOIN brand USING (brand_id)
UNION ALL SELECT 'product_seller', count(seller_id) FROM product ANTI JOIN seller USING (seller_id)
UNION ALL SELECT 'link_promotion', count(promotion_id) FROM promotion_product ANTI JOIN promotion USING (promotion_id)
UNION ALL SELECT 'link_product', count(product_id) FROM promotion_product ANTI JOIN product USING (product_id)
UNION ALL SELECT 'order_customer', count(customer_id) FROM all_orders ANTI JOIN shop_customer USING (customer_id)
UNION ALL SELECT 'line_product', count(product_id) FROM all_lines ANTI JOIN product USING (product_id)
UNION ALL SELECT 'line_order', count(order_id) FROM all_lines ANTI JOIN all_orders USING (order_id)
UNION ALL SELECT 'line_order_date', count(order_id) FILTER (order_date IS NOT NULL)
FROM all_lines ANTI JOIN all_orders USING (order_id, order_date)
