WITH brands AS (
    SELECT brand_id FROM brand WHERE length(brand_name) <= 100 AND coalesce(length(country), 0) <= 50
), categories AS (
    SELECT category_id FROM category
    WHERE length(category_name) <= 100 AND level IN (1, 2)
      AND coalesce(parent_category_id, category_id) IN (SELECT category_id FROM category)
), sellers AS (
    SELECT seller_id FROM seller
    WHERE length(seller_name) <= 150 AND length(seller_type) <= 50 AND length(country) <= 50
      AND rating BETWEEN 0 AND 5
), customers AS (
    SELECT min(customer_id) FROM shop_customer
    WHERE length(customer_name) <= 150 AND length(email) <= 180 AND coalesce(length(phone), 0) <= 20
      AND length(country) <= 50
    GROUP BY email
), promotions AS (
    SELECT promotion_id FROM promotion
    WHERE length(promotion_name) <= 100 AND length(promotion_type) <= 50
      AND discount_type IN ('percentage', 'fixed_amount') AND discount_value > 0 AND end_date >= start_date
), products AS (
    SELECT product_id FROM product
    SEMI JOIN categories USING (category_id) SEMI JOIN brands USING (brand_id) SEMI JOIN sellers USING (seller_id)
    WHERE length(product_name) <= 200 AND discount_price BETWEEN 0.01 AND price AND stock_qty >= 0
      AND rating BETWEEN 0 AND 5
), links AS (
    SELECT min(promo_product_id)
    FROM promotion_product SEMI JOIN promotions USING (promotion_id) SEMI JOIN products USING (product_id)
    GROUP BY promotion_id, product_id
)
SELECT 'brand' AS table_name, brand_id AS id FROM brands
UNION ALL SELECT 'category', * FROM categories
UNION ALL SELECT 'seller', * FROM sellers
UNION ALL SELECT 'shop_customer', * FROM customers
UNION ALL SELECT 'promotion', * FROM promotions
UNION ALL SELECT 'product', * FROM products
UNION ALL SELECT 'promotion_product', * FROM links
