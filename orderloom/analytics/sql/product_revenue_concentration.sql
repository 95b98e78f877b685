WITH ranked AS (
    SELECT product_id, sum(subtotal)::DECIMAL(18, 2) AS revenue, row_number() OVER best_first AS revenue_rank,
           (sum(revenue) OVER best_first)::DECIMAL(18, 2) AS running_revenue, sum(revenue) OVER () AS total
    FROM ${revenue_lines}
    GROUP BY product_id
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (total),
       CASE
           WHEN running_revenue - revenue < 0.80 * total THEN 'A'
           WHEN running_revenue - revenue < 0.95 * total THEN 'B'
           ELSE 'C'
       END AS revenue_class
FROM ranked
