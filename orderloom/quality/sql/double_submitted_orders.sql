WITH units AS (
    SELECT order_id, product_id, sum(quantity) AS units FROM order_item GROUP BY ALL
), baskets AS (
    SELECT order_id, list((product_id, units) ORDER BY product_id) AS basket FROM units GROUP BY ALL
)
SELECT order_id, customer_id, order_date, total_amount, lag(order_id) OVER repeats AS previous_order_id
FROM shop_order JOIN baskets USING (order_id)
WINDOW repeats AS (PARTITION BY customer_id, basket ORDER BY order_date, order_id)
QUALIFY order_date <= lag(order_date) OVER repeats + INTERVAL 60 SECOND
