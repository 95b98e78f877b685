SELECT product.product_id, product.seller_id, stock_qty,
       coalesce(sum(quantity) FILTER (order_day >= DATE '2025-05-02'), 0)::BIGINT AS units_30d,
       ((6000 * stock_qty::HUGEINT + sign(stock_qty) * units_30d) // if(units_30d > 0, 2 * units_30d, NULL) * 0.01)
           ::DECIMAL(18, 2) AS days_of_cover,
       max(order_date) AS last_sold_at
FROM product
LEFT JOIN ${revenue_lines} AS line ON line.product_id = product.product_id AND order_day < DATE '2025-06-01'
GROUP BY product.product_id, product.seller_id, stock_qty
