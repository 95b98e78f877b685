WITH all_orders AS ${stored_and_incoming_orders},
all_lines AS ${stored_and_incoming_lines},
key_values (rule, value) AS (
    SELECT 'pk_brand', brand_id::TEXT FROM brand
    UNION ALL SELECT 'pk_category', category_id::TEXT FROM category
    UNION ALL SELECT 'pk_seller', seller_id::TEXT FROM seller
    UNION ALL SELECT 'pk_shop_customer', customer_id::TEXT FROM shop_customer
    UNION ALL SELECT 'pk_product', product_id::TEXT FROM product
    UNION ALL SELECT 'pk_promotion', promotion_id::TEXT FROM promotion
    UNION ALL SELECT 'pk_promotion_product', promo_product_id::TEXT FROM promotion_product
    UNION ALL SELECT 'uq_email', email FROM shop_customer
    UNION ALL SELECT 'uq_promotion_product', promotion_id || '/' || product_id FROM promotion_product
    UNION ALL SELECT 'pk_order', order_id::TEXT FROM all_orders
    UNION ALL SELECT 'pk_order_partitioned', order_id || '/' || order_date FROM all_orders
    UNION ALL SELECT 'pk_line', order_item_id::TEXT FROM all_lines
    UNION ALL SELECT 'pk_line_partitioned', order_item_id || '/' || order_date FROM all_lines
), repeated AS (
    SELECT rule, count(*) - 1 AS surplus FROM key_values GROUP BY rule, value HAVING count(value) > 1
), rules AS (
    SELECT unnest([
        'pk_brand', 'pk_category', 'pk_seller', 'pk_shop_customer', 'pk_product', 'pk_promotion',
        'pk_promotion_product', 'uq_email', 'uq_promotion_product', 'pk_order', 'pk_order_partitioned',
        'pk_line', 'pk_line_partitioned'
    ]) AS rule
)
SELECT rule, count(surplus) AS violations, coalesce(sum(surplus), 0)::BIGINT AS surplus_rows
FROM rules LEFT JOIN repeated USING (rule)
GROUP BY ALL
