CREATE OR REPLACE TEMPORARY FUNCTION monthly_revenue_report(
  from_date DATE DEFAULT DATE '2025-01-01',
  to_date DATE DEFAULT DATE '2025-05-31',
  seller_id BIGINT DEFAULT NULL,
  brand_id BIGINT DEFAULT NULL,
  category_id BIGINT DEFAULT NULL,
  customer_id BIGINT DEFAULT NULL
)
RETURNS TABLE (month_start DATE, order_count BIGINT, units_sold BIGINT, revenue DECIMAL(18, 2))
COMMENT 'Orders, units and revenue per month'
RETURN
  WITH lines AS (FROM report_product_lines(from_date, to_date, seller_id, brand_id, category_id)),
  orders AS (SELECT order_id, order_date FROM report_revenue_orders(from_date, to_date, customer_id)),
  -- The arguments leave one of these two. All lines are summed before the join; one customer's are picked by it.
  of_everyone AS (
    FROM lines
    |> WHERE customer_id IS NULL
    |> AGGREGATE sum(quantity) AS units, sum(cents) AS cents GROUP BY order_id, order_date
    |> JOIN orders USING (order_id, order_date)
  ),
  of_one_customer AS (
    FROM lines
    |> WHERE customer_id IS NOT NULL
    |> SEMI JOIN orders USING (order_id, order_date)
    |> AGGREGATE sum(quantity) AS units, sum(cents) AS cents GROUP BY order_id, order_date
  )
  FROM of_everyone
  |> UNION ALL TABLE of_one_customer
  |> AGGREGATE count(*), sum(units), sum(cents) * 0.01
     GROUP BY trunc(CAST(order_date AS DATE), 'month') AS month_start
  |> ORDER BY month_start
