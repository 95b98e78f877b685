SELECT time_bucket(INTERVAL 1 MONTH, order_date::DATE) AS month, count(*) AS orders,
       sum(total_amount)::DECIMAL(18, 2) AS gross_value
FROM shop_order
GROUP BY ALL
