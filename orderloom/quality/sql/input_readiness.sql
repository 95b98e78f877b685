SELECT (SELECT count(*) FROM shop_customer) AS customer_count,
       (SELECT count(*) FILTER (price > 0) FROM product) AS valid_product_count
