WITH looks AS (
    SELECT unnest([TIMESTAMP '2025-03-01', TIMESTAMP '2025-04-16', TIMESTAMP '2025-06-05']) AS snapshot_at, *
    FROM ${season_revenue_lines}
), history AS (
    SELECT snapshot_at, month_start, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
           sum(subtotal)::DECIMAL(18, 2) AS revenue
    FROM looks
    WHERE known_at < snapshot_at
    GROUP BY ALL
)
SELECT *, (revenue - lag(revenue) OVER (PARTITION BY month_start ORDER BY snapshot_at))::DECIMAL(18, 2)
              AS revenue_change
FROM history
