SELECT seller_id, count(DISTINCT order_id) AS order_count, sum(subtotal)::DECIMAL(18, 2) AS gross_value,
       sum(if(status IN ('PAID', 'SHIPPED', 'DELIVERED'), subtotal, 0))::DECIMAL(18, 2) AS revenue,
       sum(if(status = 'PLACED', subtotal, 0))::DECIMAL(18, 2) AS placed_value,
       sum(if(status = 'CANCELLED', subtotal, 0))::DECIMAL(18, 2) AS cancelled_value,
       sum(if(status = 'RETURNED', subtotal, 0))::DECIMAL(18, 2) AS returned_value,
       ((20000 * count(DISTINCT order_id) FILTER (status = 'CANCELLED') + order_count) // (2 * order_count) * 0.01)
           ::DECIMAL(7, 2) AS cancelled_pct,
       ((20000 * count(DISTINCT order_id) FILTER (status = 'RETURNED') + order_count) // (2 * order_count) * 0.01)
           ::DECIMAL(7, 2) AS returned_pct
FROM ${sales_lines}
GROUP BY seller_id
