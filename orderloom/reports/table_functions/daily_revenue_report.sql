CREATE OR REPLACE TEMPORARY FUNCTION daily_revenue_report(
  from_date DATE,
  to_date DATE,
  seller_id BIGINT DEFAULT NULL,
  brand_id BIGINT DEFAULT NULL,
  category_id BIGINT DEFAULT NULL
)
RETURNS TABLE (report_date DATE, order_count BIGINT, units_sold BIGINT, revenue DECIMAL(18, 2))
COMMENT 'Orders, units and revenue per day'
RETURN
  FROM report_product_lines(from_date, to_date, seller_id, brand_id, category_id)
  |> AGGREGATE sum(quantity) AS units, sum(cents) AS cents GROUP BY order_id, order_date
  |> JOIN report_revenue_orders(from_date, to_date, NULL) USING (order_id, order_date)
  |> AGGREGATE count(*), sum(units), sum(cents) * 0.01 GROUP BY CAST(order_date AS DATE) AS report_date
  |> ORDER BY report_date
