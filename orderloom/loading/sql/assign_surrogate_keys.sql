SELECT feed_id,
       coalesce(
           order_item_id,
           (SELECT coalesce(max(order_item_id), 0) FROM ${stored_and_incoming_lines})
               + count(*) FILTER (order_item_id IS NULL) OVER (ORDER BY feed_id)
       ) AS order_item_id,
       message.order_item_id IS NULL AS assigned
FROM (SELECT DISTINCT feed_id, order_item_id FROM order_item_feed) AS message
