SELECT ((200 * (SELECT count(*) FROM order_item) + count(*)) // nullif(2 * count(*), 0) * 0.01)::DECIMAL(18, 2)
           AS avg_items_per_order
FROM shop_order
