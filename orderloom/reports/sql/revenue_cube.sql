SELECT month_start, seller_id, brand_id, category_id, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units_sold, sum(subtotal)::DECIMAL(18, 2) AS revenue
FROM ${revenue_lines}
GROUP BY CUBE (month_start, seller_id, brand_id, category_id)
HAVING count(*) > 0
