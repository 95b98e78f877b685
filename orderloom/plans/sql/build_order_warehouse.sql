SELECT month AS month_start, orders, gross_value, order_count, units_sold, revenue
FROM ${monthly_order_distribution}
LEFT JOIN ${monthly_revenue_report} AS snapshot ON snapshot.month_start = month
