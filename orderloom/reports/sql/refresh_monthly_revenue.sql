WITH marked AS (
    SELECT line.*,
           line.status IN ('PAID', 'SHIPPED', 'DELIVERED') AS counted,
           coalesce(message.status, line.status) IN ('PAID', 'SHIPPED', 'DELIVERED') AS counts
    FROM ${sales_lines} AS line
    LEFT JOIN ${newest_status_messages} AS message USING (order_id)
)
SELECT month_start,
       count(DISTINCT order_id) FILTER (counts) AS order_count,
       coalesce(sum(quantity) FILTER (counts), 0)::BIGINT AS units_sold,
       coalesce(sum(subtotal) FILTER (counts), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(subtotal) FILTER (counted), 0)::DECIMAL(18, 2) AS previous_revenue
FROM marked
WHERE counted OR counts
GROUP BY ALL
