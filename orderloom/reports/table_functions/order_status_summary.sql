CREATE OR REPLACE TEMPORARY FUNCTION order_status_summary(
  from_date DATE,
  to_date DATE,
  customer_id BIGINT DEFAULT NULL
)
RETURNS TABLE (status STRING, order_count BIGINT, total_amount DECIMAL(18, 2), percentage DECIMAL(7, 2))
COMMENT 'The number, value and share of orders per status'
RETURN
  FROM report_orders_between(from_date, to_date, customer_id)
  |> AGGREGATE count(*) AS orders, sum(total_amount) AS amount GROUP BY status
  |> EXTEND CAST(100 * orders AS DECIMAL(18, 0)) / sum(orders) OVER () AS share
  |> ORDER BY orders DESC, status
