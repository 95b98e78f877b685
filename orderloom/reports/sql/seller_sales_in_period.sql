SELECT seller_id, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
       sum(subtotal)::DECIMAL(18, 2) AS revenue
FROM ${sales_lines}
WHERE month_start = DATE '2025-03-01'
GROUP BY ALL
