WITH newest AS (
    SELECT * EXCLUDE (feed_id, received_at, reject_reason)
    FROM ${product_records}
    SEMI JOIN category USING (category_id) SEMI JOIN brand USING (brand_id) SEMI JOIN seller USING (seller_id)
    WHERE reject_reason IS NULL AND discount_price BETWEEN 0.01 AND price AND stock_qty >= 0
      AND rating BETWEEN 0 AND 5
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, feed_id DESC) = 1
)
SELECT *, if(product_id IN (SELECT product_id FROM product), 'replaced', 'inserted') AS outcome FROM newest
UNION ALL
SELECT *, 'kept' FROM product ANTI JOIN newest USING (product_id)
