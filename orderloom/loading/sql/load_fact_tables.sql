WITH dimensions AS ${loadable_dimension_rows},
good_orders AS (
    SELECT order_id, order_date FROM shop_order
    WHERE customer_id IN (SELECT id FROM dimensions WHERE table_name = 'shop_customer')
      AND status IN ('PLACED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
      AND total_amount >= 0 AND created_at >= order_date
), good_lines AS (
    SELECT order_item_id FROM order_item SEMI JOIN good_orders USING (order_id, order_date)
    WHERE product_id IN (SELECT id FROM dimensions WHERE table_name = 'product')
      AND quantity > 0 AND unit_price > 0 AND subtotal = quantity * unit_price::DECIMAL(28, 2)
      AND created_at >= order_date
)
SELECT 'shop_order' AS table_name, count(*) AS rows_written,
       (SELECT count(*) FROM shop_order) - count(*) AS rows_rejected
FROM good_orders
UNION ALL
SELECT 'order_item', count(*), (SELECT count(*) FROM order_item) - count(*) FROM good_lines
