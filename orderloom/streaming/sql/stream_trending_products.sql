WITH windowed AS (
    SELECT DISTINCT feed_id, product_id, quantity,
           time_bucket(INTERVAL 6 HOUR, order_date) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM order_item_feed
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0
      AND subtotal = quantity * unit_price::DECIMAL(28, 2)
)
SELECT window_start, product_id, sum(quantity)::BIGINT AS quantity_sold,
       (row_number() OVER (PARTITION BY window_start ORDER BY quantity_sold DESC, product_id))::INTEGER
           AS rank_in_window
FROM windowed
GROUP BY window_start, product_id
QUALIFY rank_in_window <= 20
