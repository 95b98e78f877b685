SELECT time_bucket(INTERVAL 1 MONTH, order_date::DATE) AS month, product_id,
       sum(subtotal)::DECIMAL(18, 2) AS revenue
FROM order_item
GROUP BY ALL
