WITH order_nulls AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (feed_id, received_at, changed_at))) FROM order_feed
), line_nulls AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (feed_id, received_at, order_item_id))) FROM order_item_feed
)
SELECT 'order_feed.' || name AS rule, value AS violations FROM (UNPIVOT order_nulls ON COLUMNS(*))
UNION ALL
SELECT 'order_item_feed.' || name, value FROM (UNPIVOT line_nulls ON COLUMNS(*))
