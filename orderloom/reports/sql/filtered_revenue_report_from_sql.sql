WITH marked AS (
    SELECT month_start, order_id, quantity, subtotal,
           seller_id = (SELECT min(seller_id) FROM seller) IS NOT FALSE AS by_seller,
           brand_id = (SELECT min(brand_id) FROM brand) IS NOT FALSE AS by_brand,
           category_id = (SELECT min(category_id) FROM category) IS NOT FALSE AS by_category,
           customer_id = (SELECT min(customer_id) FROM shop_customer) IS NOT FALSE AS by_customer
    FROM ${season_revenue_lines}
), calls AS (
    SELECT 'seller' AS call_name, * FROM marked WHERE by_seller
    UNION ALL SELECT 'brand', * FROM marked WHERE by_brand
    UNION ALL SELECT 'category', * FROM marked WHERE by_category
    UNION ALL SELECT 'customer', * FROM marked WHERE by_customer
    UNION ALL SELECT 'combined', * FROM marked WHERE by_seller AND by_brand AND by_category
)
SELECT call_name, month_start, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
       sum(subtotal)::DECIMAL(18, 2) AS revenue
FROM calls
GROUP BY ALL
