SELECT DISTINCT line.feed_id AS line_feed_id, opening.feed_id AS order_feed_id, line.order_id, customer_id, subtotal
FROM order_item_feed AS line
LEFT JOIN order_feed AS opening
       ON opening.status = 'PLACED' AND opening.order_id = line.order_id AND opening.order_date = line.order_date
      AND abs(epoch_us(opening.received_at) - epoch_us(line.received_at)) <= 3600000000
