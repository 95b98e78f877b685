SELECT DISTINCT * FROM order_item_feed SEMI JOIN product USING (product_id)
WHERE order_id IS NOT NULL AND quantity > 0 AND unit_price > 0
  AND subtotal = quantity * unit_price::DECIMAL(28, 2) AND created_at >= order_date
