SELECT *, pair_orders / orders_a AS confidence,
       pair_orders * (SELECT count(DISTINCT order_id) FROM ${revenue_lines}) / (orders_a * orders_b) AS lift
FROM ${basket_pairs}
WHERE pair_orders >= 3
