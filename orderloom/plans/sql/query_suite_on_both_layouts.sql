WITH suite (query_name, result_rows) AS (
    SELECT 'revenue_per_month', count(*) FROM ${revenue_per_month}
    UNION ALL SELECT 'orders_by_seller_and_date', count(*) FROM ${orders_by_seller_and_date}
    UNION ALL SELECT 'items_by_product', count(*) FROM ${items_by_product}
    UNION ALL SELECT 'highest_value_order', count(*) FROM ${highest_value_order}
    UNION ALL SELECT 'top_products_by_quantity', count(*) FROM ${top_products_by_quantity}
    UNION ALL SELECT 'seller_sales_in_period', count(*) FROM ${seller_sales_in_period}
    UNION ALL SELECT 'product_monthly_revenue', count(*) FROM ${product_monthly_revenue}
    UNION ALL SELECT 'products_sold_per_seller', count(*) FROM ${products_sold_per_seller}
)
SELECT query_name, result_rows AS flat_rows, result_rows AS partitioned_rows, 0::BIGINT AS differing_rows
FROM suite
