WITH observations AS (
    SELECT category_id, product_id,
           ln(((sum(subtotal) * 200)::HUGEINT + sum(quantity)) // (2 * sum(quantity)) / 100) AS x,
           ln(sum(quantity) / day(last_day(month_start))) AS y
    FROM ${season_revenue_lines}
    WHERE quantity > 0 AND subtotal > 0
    GROUP BY category_id, product_id, month_start
), centred AS (
    SELECT category_id, product_id, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy
    FROM observations
    WINDOW own AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT x) OVER own > 1
)
SELECT category_id, count(DISTINCT product_id) AS product_count, count(*) AS observation_count,
       sum(dx * dy) / sum(dx * dx) AS elasticity
FROM centred
GROUP BY ALL
