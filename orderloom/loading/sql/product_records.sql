WITH numbers AS (
    SELECT *, list_transform(
        record ->> ['price', 'discount_price', 'stock_qty', 'rating'],
        lambda text: if(regexp_full_match(text, '-?\d+(\.\d+)?'), text, NULL)
    ) AS number
    FROM ${dimension_records}
    WHERE target_table = 'product'
)
SELECT feed_id, received_at, product_id, record ->> 'product_name' AS product_name, category_id, brand_id, seller_id,
       try_cast(number[1] AS DECIMAL(12, 2)) AS price,
       try_cast(number[2] AS DECIMAL(12, 2)) AS discount_price,
       try_cast(try_cast(number[3] AS DECIMAL(18, 0)) AS INTEGER) AS stock_qty,
       try_cast(try_cast(number[4] AS DECIMAL(18, 1)) AS DECIMAL(2, 1)) AS rating,
       created_at, is_active,
       CASE
           WHEN record IS NULL THEN 'payload'
           WHEN product_id IS NULL THEN 'product_id'
           WHEN product_name IS NULL OR length(product_name) > 200 THEN 'product_name'
           WHEN category_id IS NULL THEN 'category_id'
           WHEN brand_id IS NULL THEN 'brand_id'
           WHEN seller_id IS NULL THEN 'seller_id'
           WHEN price IS NULL THEN 'price'
           WHEN discount_price IS NULL THEN 'discount_price'
           WHEN stock_qty IS NULL THEN 'stock_qty'
           WHEN rating IS NULL THEN 'rating'
           WHEN created_at IS NULL THEN 'created_at'
           WHEN is_active IS NULL THEN 'is_active'
       END AS reject_reason
FROM numbers
