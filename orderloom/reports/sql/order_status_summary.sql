WITH season AS (
    SELECT *, count(*) OVER () AS all_orders
    FROM shop_order
    WHERE order_date::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-05-31'
)
SELECT status, count(*) AS order_count, sum(total_amount)::DECIMAL(18, 2) AS total_amount,
       ((20000 * order_count + all_orders) // (2 * all_orders) * 0.01)::DECIMAL(7, 2) AS percentage
FROM season
GROUP BY status, all_orders
