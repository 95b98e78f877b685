WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM ${revenue_lines})
    QUALIFY buyers >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS common_buyers,
       common_buyers / (a.buyers + b.buyers - common_buyers) AS similarity
FROM purchases AS a JOIN purchases AS b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING 5 * common_buyers >= a.buyers + b.buyers - common_buyers
