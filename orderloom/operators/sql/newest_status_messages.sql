SELECT * FROM ${status_messages}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, feed_id DESC) = 1
