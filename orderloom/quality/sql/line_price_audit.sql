WITH notices AS (
    SELECT feed_id, product_id, received_at, price FROM ${product_records} WHERE price > 0
), incoming AS (
    SELECT DISTINCT feed_id, product_id, order_date, unit_price FROM order_item_feed WHERE order_date IS NOT NULL
), priced AS (
    SELECT incoming.*, coalesce(notices.price, product.price) AS list_price, notices.feed_id AS notice_feed_id
    FROM incoming
    LEFT JOIN notices ON notices.product_id = incoming.product_id AND notices.received_at <= incoming.order_date
    LEFT JOIN product ON product.product_id = incoming.product_id
    QUALIFY row_number() OVER (PARTITION BY incoming.feed_id ORDER BY received_at DESC, notices.feed_id DESC) = 1
)
SELECT * FROM priced WHERE unit_price <> list_price
