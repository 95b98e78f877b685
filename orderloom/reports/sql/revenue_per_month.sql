SELECT time_bucket(INTERVAL 1 MONTH, order_date::DATE) AS month, sum(total_amount)::DECIMAL(18, 2) AS total_revenue
FROM shop_order
WHERE status IN ('PAID', 'SHIPPED', 'DELIVERED')
GROUP BY ALL
