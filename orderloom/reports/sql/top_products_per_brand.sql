SELECT brand_id, product_id, sum(quantity)::BIGINT AS quantity_sold, sum(subtotal)::DECIMAL(18, 2) AS revenue,
       dense_rank() OVER (PARTITION BY brand_id ORDER BY quantity_sold DESC, revenue DESC) AS rank_in_brand
FROM ${season_revenue_lines}
GROUP BY brand_id, product_id
QUALIFY rank_in_brand <= 10
