SELECT status, count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS total_amount,
       ((20000 * order_count + all_orders) // (2 * all_orders) * 0.01)::DECIMAL(7, 2) AS percentage
FROM (SELECT *, count(*) OVER () AS all_orders FROM ${newest_status_messages})
GROUP BY status, all_orders
