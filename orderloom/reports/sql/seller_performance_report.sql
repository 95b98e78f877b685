WITH earnings AS (
    SELECT seller_id, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
           sum(quantity)::BIGINT AS units_sold, (sum(subtotal) * 100)::HUGEINT AS cents
    FROM ${season_revenue_lines}
    GROUP BY ALL
), breadth AS (
    SELECT seller_id, count(DISTINCT product_id) AS distinct_products_sold
    FROM order_item JOIN product USING (product_id)
    WHERE order_date::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-05-31'
    GROUP BY ALL
)
SELECT seller_id, order_count, customer_count, distinct_products_sold, units_sold,
       (cents * 0.01)::DECIMAL(18, 2) AS revenue,
       ((2 * cents + sign(cents) * order_count) // (2 * order_count) * 0.01)::DECIMAL(18, 2)
           AS average_revenue_per_order
FROM earnings JOIN breadth USING (seller_id)
