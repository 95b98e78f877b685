SELECT * EXCLUDE (product_id, created_at)
FROM order_item
SEMI JOIN (SELECT min(product_id) AS product_id FROM product) USING (product_id)
