WITH pack (report_name, row_count, amount) AS (
    SELECT 'monthly_revenue_report', count(*), sum(revenue) FROM ${monthly_revenue_report}
    UNION ALL SELECT 'daily_revenue_report', count(*), sum(revenue) FROM ${daily_revenue_report}
    UNION ALL SELECT 'seller_performance_report', count(*), sum(revenue) FROM ${seller_performance_report}
    UNION ALL SELECT 'top_products_per_brand', count(*), sum(revenue) FROM ${top_products_per_brand}
              WHERE rank_in_brand <= 5
    UNION ALL SELECT 'order_status_summary', count(*), sum(total_amount) FROM ${order_status_summary}
)
SELECT report_name, row_count, coalesce(amount, 0)::DECIMAL(18, 2) AS amount FROM pack
