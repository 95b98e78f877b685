SELECT 'shop_order' AS table_name, order_id AS id, strftime(order_date, '%Y_%m') AS month, total_amount AS amount
FROM shop_order
UNION ALL
SELECT 'order_item', order_item_id, strftime(order_date, '%Y_%m'), subtotal FROM order_item
