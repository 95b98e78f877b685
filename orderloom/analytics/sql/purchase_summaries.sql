SELECT customer_id, (DATE '2025-06-01' - max(order_date)::DATE)::INTEGER AS recency_days, count(*) AS order_count,
       sum(total_amount)::DECIMAL(18, 2) AS spend
FROM shop_order
WHERE status IN ('PAID', 'SHIPPED', 'DELIVERED') AND order_date < TIMESTAMP '2025-06-01'
GROUP BY ALL
