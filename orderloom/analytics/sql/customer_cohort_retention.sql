WITH purchases AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM shop_order
    WHERE status IN ('PAID', 'SHIPPED', 'DELIVERED')
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(total_amount)::DECIMAL(18, 2) AS revenue,
       ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(7, 2) AS retention_pct
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
