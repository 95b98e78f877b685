WITH offered AS (
    SELECT DISTINCT order_item_id, promotion_id, subtotal,
           least(subtotal, if(discount_type = 'percentage',
                              round(subtotal::DECIMAL(24, 2) * discount_value * 0.01, 2), discount_value)) AS amount
    FROM order_item JOIN promotion_product USING (product_id) JOIN promotion USING (promotion_id)
    WHERE order_date::DATE BETWEEN start_date AND end_date AND discount_type IN ('percentage', 'fixed_amount')
)
SELECT order_item_id, count(*) OVER (PARTITION BY order_item_id) AS promotion_count, promotion_id,
       amount::DECIMAL(12, 2) AS discount, (subtotal - amount)::DECIMAL(12, 2) AS net_subtotal
FROM offered
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY amount DESC, promotion_id) = 1
