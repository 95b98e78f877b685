WITH records AS ${product_records}
SELECT feed_id, good.* EXCLUDE (feed_id, received_at, reject_reason), records.reject_reason
FROM records LEFT JOIN (SELECT * FROM records WHERE reject_reason IS NULL) AS good USING (feed_id)
