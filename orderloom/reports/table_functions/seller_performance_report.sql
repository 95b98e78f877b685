CREATE OR REPLACE TEMPORARY FUNCTION seller_performance_report(
  from_date DATE,
  to_date DATE,
  seller_id BIGINT DEFAULT NULL
)
RETURNS TABLE (
  seller_id BIGINT,
  order_count BIGINT,
  customer_count BIGINT,
  distinct_products_sold BIGINT,
  units_sold BIGINT,
  revenue DECIMAL(18, 2),
  average_revenue_per_order DECIMAL(18, 2)
)
COMMENT 'Orders, customers, products, units and revenue per seller; products count whatever the status'
RETURN
  FROM report_product_lines(from_date, to_date, seller_id, NULL, NULL) AS sold
  |> JOIN report_revenue_orders(from_date, to_date, NULL) USING (order_id, order_date)
  |> AGGREGATE sum(quantity) AS units, sum(cents) AS cents
     GROUP BY order_id, order_date, customer_id, sold.seller_id AS seller
  |> AGGREGATE count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(units) AS units_sold,
               CAST(sum(cents) * 0.01 AS DECIMAL(18, 2)) AS revenue
     GROUP BY seller
  |> JOIN (
       FROM report_lines_between(from_date, to_date)
       |> SELECT DISTINCT product_id
       |> JOIN report_products AS product USING (product_id)
       |> AGGREGATE count(*) AS products GROUP BY product.seller_id AS seller
     ) USING (seller)
  |> SELECT seller, orders, customers, products, units_sold, revenue, revenue / orders
  |> ORDER BY revenue DESC, seller
