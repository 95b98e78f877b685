SELECT top.category_id, top.category_name, top.parent_category_id,
       coalesce(sum(subtotal) FILTER (member.category_id = top.category_id), 0)::DECIMAL(18, 2) AS own_revenue,
       coalesce(sum(subtotal), 0)::DECIMAL(18, 2) AS tree_revenue,
       count(DISTINCT order_id) AS tree_order_count
FROM category AS top
JOIN category AS member ON top.category_id IN (member.category_id, member.parent_category_id)
LEFT JOIN ${revenue_lines} AS line ON line.category_id = member.category_id
GROUP BY ALL
