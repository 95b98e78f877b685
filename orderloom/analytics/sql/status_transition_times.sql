WITH moves AS (
    SELECT order_id, status AS from_status, lead(status) OVER (PARTITION BY order_id ORDER BY version) AS to_status,
           (epoch_us(valid_to) - epoch_us(valid_from)) // 1000000 AS wait
    FROM ${order_status_history}
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       list(wait ORDER BY wait)[(transitions + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait)[(9 * transitions + 9) // 10] AS p90_seconds,
       max(wait) AS max_seconds
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
