WITH newest AS (
    SELECT order_id, customer_id, order_date, status, total_amount, created_at
    FROM order_feed
    WHERE feed_id IN (SELECT feed_id FROM ${quarantine_order_feed} WHERE reject_reason IS NULL)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, feed_id DESC) = 1
)
SELECT *,
       if(strftime(order_date, '%Y-%m') BETWEEN '2025-01' AND '2025-05', date_trunc('month', order_date)::DATE, NULL)
           AS order_month
FROM (SELECT * FROM newest UNION ALL SELECT * FROM shop_order ANTI JOIN newest USING (order_id))
