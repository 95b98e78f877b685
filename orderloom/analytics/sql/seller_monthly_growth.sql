WITH season AS ${season_revenue_lines},
grid AS (
    SELECT DISTINCT seller_id,
           unnest(range(DATE '2025-01-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM season
), monthly AS (
    SELECT seller_id, month_start, coalesce(sum(subtotal), 0)::DECIMAL(18, 2) AS revenue
    FROM grid LEFT JOIN season USING (seller_id, month_start)
    GROUP BY ALL
), compared AS (
    SELECT *, nullif(lag(revenue::DECIMAL(28, 2)) OVER months * 100, 0)::HUGEINT AS base,
           (revenue::DECIMAL(28, 2) * 100)::HUGEINT - base AS change, sum(revenue) OVER months AS running
    FROM monthly
    WINDOW months AS (PARTITION BY seller_id ORDER BY month_start)
)
SELECT seller_id, month_start, revenue,
       (sign(change) * sign(base) * ((20000 * abs(change) + abs(base)) // (2 * abs(base))) * 0.01)::DECIMAL(18, 2)
           AS growth_pct,
       running::DECIMAL(18, 2) AS running_revenue,
       rank() OVER (PARTITION BY month_start ORDER BY revenue DESC) AS rank_in_month
FROM compared
