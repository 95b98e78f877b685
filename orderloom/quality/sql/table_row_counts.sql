SELECT 'brand' AS table_name, count(*) AS row_count FROM brand
UNION ALL SELECT 'category', count(*) FROM category
UNION ALL SELECT 'seller', count(*) FROM seller
UNION ALL SELECT 'shop_customer', count(*) FROM shop_customer
UNION ALL SELECT 'promotion', count(*) FROM promotion
UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'promotion_product', count(*) FROM promotion_product
UNION ALL SELECT 'shop_order', count(*) FROM shop_order
UNION ALL SELECT 'order_item', count(*) FROM order_item
