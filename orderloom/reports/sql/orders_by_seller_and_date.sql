SELECT order_id, customer_id, order_date, status, total_amount
FROM shop_order
WHERE order_id IN (
    SELECT order_id FROM ${sales_lines}
    WHERE month_start = DATE '2025-03-01' AND seller_id = (SELECT min(seller_id) FROM seller)
)
