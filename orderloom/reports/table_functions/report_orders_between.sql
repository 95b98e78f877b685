CREATE OR REPLACE TEMPORARY FUNCTION report_orders_between(from_date DATE, to_date DATE, customer BIGINT)
RETURNS TABLE
COMMENT 'Orders of a range of whole days, of one customer unless that is null'
RETURN
  SELECT order_id, order_date, customer_id, status, total_amount
  FROM report_orders
  WHERE order_date >= CAST(from_date AS TIMESTAMP_NTZ)
    AND order_date < CAST(date_add(to_date, 1) AS TIMESTAMP_NTZ)
    AND (order_month IS NULL OR order_month BETWEEN trunc(from_date, 'month') AND to_date)
    AND nvl2(customer, customer_id = customer, true)
