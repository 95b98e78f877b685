CREATE OR REPLACE TEMPORARY FUNCTION top_products_per_brand(
  from_date DATE,
  to_date DATE,
  brand_id BIGINT DEFAULT NULL,
  top_n INT DEFAULT 10
)
RETURNS TABLE (brand_id BIGINT, product_id BIGINT, quantity_sold BIGINT, revenue DECIMAL(18, 2), rank_in_brand BIGINT)
COMMENT 'The best products of each brand by units, then revenue; ties share a rank'
RETURN
  FROM report_product_lines(from_date, to_date, NULL, brand_id, NULL) AS sold
  |> JOIN report_revenue_orders(from_date, to_date, NULL) USING (order_id, order_date)
  |> AGGREGATE sum(quantity) AS units, sum(cents) * 0.01 AS amount GROUP BY sold.brand_id AS brand, product_id
  |> EXTEND dense_rank() OVER (PARTITION BY brand ORDER BY units DESC, amount DESC) AS place
  |> WHERE place <= greatest(top_n, 1)
  |> ORDER BY brand, place, product_id
