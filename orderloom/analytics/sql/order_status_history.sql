WITH changes AS (
    SELECT * FROM ${status_messages}
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, feed_id)
)
SELECT order_id, (row_number() OVER life)::INTEGER AS version, status, changed_at AS valid_from,
       lead(changed_at) OVER life AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW life AS (PARTITION BY order_id ORDER BY changed_at, feed_id)
