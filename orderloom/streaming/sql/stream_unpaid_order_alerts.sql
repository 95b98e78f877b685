SELECT order_id, min(changed_at) FILTER (status = 'PLACED') AS placed_at, placed_at + INTERVAL 24 HOUR AS due_at,
       min(changed_at) FILTER (status <> 'PLACED') AS moved_at
FROM ${status_messages}
GROUP BY order_id
HAVING (moved_at IS NULL OR moved_at > due_at) AND due_at <= (SELECT max(changed_at) FROM order_feed)
