WITH compared AS (
    SELECT promotion_id, product_id, quantity, subtotal,
           order_day BETWEEN start_date AND end_date AS is_during,
           start_date - order_day BETWEEN 1 AND end_date - start_date + 1 AS is_before
    FROM promotion
    LEFT JOIN (SELECT DISTINCT promotion_id, product_id FROM promotion_product) USING (promotion_id)
    LEFT JOIN ${revenue_lines} USING (product_id)
)
SELECT promotion_id, count(DISTINCT product_id) AS product_count,
       sum(if(is_during, quantity, 0))::BIGINT AS units_during,
       sum(if(is_during, subtotal, 0))::DECIMAL(18, 2) AS revenue_during,
       sum(if(is_before, quantity, 0))::BIGINT AS units_before,
       sum(if(is_before, subtotal, 0))::DECIMAL(18, 2) AS revenue_before,
       (sign(units_during - units_before) * sign(units_before)
           * ((20000 * abs(units_during - units_before) + abs(units_before)) // nullif(2 * abs(units_before), 0))
           * 0.01)::DECIMAL(18, 2) AS uplift_pct
FROM compared
GROUP BY promotion_id
