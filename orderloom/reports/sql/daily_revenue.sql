SELECT order_day AS report_date, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
       sum(subtotal)::DECIMAL(18, 2) AS revenue
FROM ${revenue_lines}
GROUP BY ALL
