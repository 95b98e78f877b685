SELECT CASE
           WHEN feed_id NOT IN (SELECT feed_id FROM ${well_formed_line_messages}) THEN 'quarantine'
           WHEN strftime(order_date, '%Y_%m') BETWEEN '2025_01' AND '2025_05'
               THEN strftime(order_date, 'order_item_%Y_%m')
           ELSE 'order_item_default'
       END AS destination,
       count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(subtotal), 0)::DECIMAL(18, 2) AS amount
FROM (SELECT DISTINCT * FROM order_item_feed)
GROUP BY destination
