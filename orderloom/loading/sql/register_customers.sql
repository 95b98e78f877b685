WITH records AS (
    SELECT feed_id, record ->> 'customer_name' AS customer_name, record ->> 'email' AS email,
           record ->> 'phone' AS phone,
           if(regexp_full_match(record ->> 'join_date', '\d{4}-\d\d-\d\d'),
              try_cast(record ->> 'join_date' AS DATE), NULL) AS join_date,
           record ->> 'country' AS country, created_at,
           if(json_exists(record, 'is_active'), is_active, true) AS is_active
    FROM ${dimension_records}
    WHERE target_table = 'customer'
), valid AS (
    SELECT * FROM records
    WHERE length(customer_name) <= 150 AND length(email) <= 180 AND coalesce(length(phone), 0) <= 20
      AND length(country) <= 50 AND join_date IS NOT NULL AND created_at IS NOT NULL AND is_active IS NOT NULL
), inserted AS (
    SELECT (SELECT coalesce(max(customer_id), 0) FROM shop_customer) + row_number() OVER (ORDER BY feed_id)
               AS customer_id, *
    FROM valid ANTI JOIN shop_customer USING (email)
    WHERE feed_id IN (SELECT min(feed_id) FROM valid GROUP BY email)
)
SELECT feed_id,
       CASE
           WHEN customer_id IS NOT NULL THEN 'inserted'
           WHEN feed_id IN (SELECT feed_id FROM valid) THEN 'duplicate'
           ELSE 'invalid'
       END AS outcome,
       inserted.* EXCLUDE (feed_id)
FROM records LEFT JOIN inserted USING (feed_id)
