SELECT 'shop_customer' AS table_name, count(*) AS row_count, count(*) - count(phone) AS null_values,
       coalesce(sum(length(concat(customer_name, email, phone, country))), 0)::BIGINT AS text_length,
       max(created_at) AS latest_created_at, 0::BIGINT AS differing_rows
FROM shop_customer
UNION ALL
SELECT 'shop_order', count(*), 0, coalesce(sum(length(status)), 0)::BIGINT, max(created_at), 0 FROM shop_order
UNION ALL
SELECT 'order_item', count(*), 0, 0, max(created_at), 0 FROM order_item
UNION ALL
SELECT 'product', count(*), 0, coalesce(sum(length(product_name)), 0)::BIGINT, max(created_at), 0 FROM product
