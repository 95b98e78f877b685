WITH all_orders AS ${stored_and_incoming_orders},
all_lines AS ${stored_and_incoming_lines}
SELECT 'category_level' AS rule, count(*) AS violations FROM category WHERE level NOT IN (1, 2)
UNION ALL SELECT 'seller_rating', count(*) FROM seller WHERE rating < 0 OR rating > 5
UNION ALL SELECT 'product_rating', count(*) FROM product WHERE rating < 0 OR rating > 5
UNION ALL SELECT 'product_price', count(*) FROM product WHERE price <= 0
UNION ALL SELECT 'product_discount_price', count(*) FROM product WHERE discount_price <= 0 OR discount_price > price
UNION ALL SELECT 'product_stock_qty', count(*) FROM product WHERE stock_qty < 0
UNION ALL SELECT 'promotion_discount_type', count(*) FROM promotion
          WHERE discount_type NOT IN ('percentage', 'fixed_amount')
UNION ALL SELECT 'promotion_discount_value', count(*) FROM promotion WHERE discount_value <= 0
UNION ALL SELECT 'promotion_dates', count(*) FROM promotion WHERE end_date < start_date
UNION ALL SELECT 'order_status', count(*) FROM all_orders
          WHERE status NOT IN ('PLACED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
UNION ALL SELECT 'order_total_amount', count(*) FROM all_orders WHERE total_amount < 0
UNION ALL SELECT 'order_created_at', count(*) FROM all_orders WHERE created_at < order_date
UNION ALL SELECT 'line_quantity', count(*) FROM all_lines WHERE quantity <= 0
UNION ALL SELECT 'line_unit_price', count(*) FROM all_lines WHERE unit_price <= 0
UNION ALL SELECT 'line_subtotal', count(*) FROM all_lines WHERE subtotal <> quantity * unit_price::DECIMAL(28, 2)
UNION ALL SELECT 'line_created_at', count(*) FROM all_lines WHERE created_at < order_date
