SELECT product_id, sum(quantity)::BIGINT AS quantity_sold
FROM order_item
GROUP BY ALL
ORDER BY quantity_sold DESC, product_id
LIMIT 20
