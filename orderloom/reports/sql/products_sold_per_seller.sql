SELECT seller_id, count(DISTINCT product_id) AS distinct_products_sold, sum(quantity)::BIGINT AS units_sold,
       sum(subtotal)::DECIMAL(18, 2) AS revenue
FROM order_item JOIN product USING (product_id)
GROUP BY ALL
