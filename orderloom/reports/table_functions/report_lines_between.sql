CREATE OR REPLACE TEMPORARY FUNCTION report_lines_between(from_date DATE, to_date DATE)
RETURNS TABLE
COMMENT 'Lines of a range of whole days, read from the partitions that can hold them'
RETURN
  SELECT order_id, order_date, product_id, quantity, CAST(subtotal * 100 AS BIGINT) AS cents
  FROM report_lines
  WHERE order_date >= CAST(from_date AS TIMESTAMP_NTZ)
    AND order_date < CAST(date_add(to_date, 1) AS TIMESTAMP_NTZ)
    AND (order_month IS NULL OR order_month BETWEEN trunc(from_date, 'month') AND to_date)
