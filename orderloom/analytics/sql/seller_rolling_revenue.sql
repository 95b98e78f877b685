WITH sold AS ${revenue_lines},
grid AS (
    SELECT seller_id, DATE '2025-01-01' + unnest(range(151))::INTEGER AS report_date
    FROM (SELECT DISTINCT seller_id FROM sold)
), spread AS (
    SELECT seller_id, customer_id, subtotal, order_day, order_day + unnest(range(28))::INTEGER AS report_date FROM sold
)
SELECT seller_id, report_date,
       coalesce(sum(subtotal) FILTER (order_day = report_date), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(subtotal) FILTER (order_day > report_date - 7), 0)::DECIMAL(18, 2) AS revenue_7d,
       count(DISTINCT customer_id) AS customers_28d
FROM grid LEFT JOIN spread USING (seller_id, report_date)
GROUP BY ALL
