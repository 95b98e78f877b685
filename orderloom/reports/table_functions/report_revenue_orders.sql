CREATE OR REPLACE TEMPORARY FUNCTION report_revenue_orders(from_date DATE, to_date DATE, customer BIGINT)
RETURNS TABLE
COMMENT 'The paid, shipped and delivered among the orders of a range of whole days'
RETURN
  SELECT order_id, order_date, customer_id
  FROM report_orders_between(from_date, to_date, customer)
  WHERE status IN ('PAID', 'SHIPPED', 'DELIVERED')
