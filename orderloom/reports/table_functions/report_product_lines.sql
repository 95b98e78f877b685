CREATE OR REPLACE TEMPORARY FUNCTION report_product_lines(
  from_date DATE,
  to_date DATE,
  seller BIGINT,
  brand BIGINT,
  category BIGINT
)
RETURNS TABLE
COMMENT 'Lines of a range of whole days whose product passes all filters that are not null'
RETURN
  SELECT order_id, order_date, product_id, seller_id, brand_id, quantity, cents
  FROM report_lines_between(from_date, to_date) JOIN report_products USING (product_id)
  WHERE nvl2(seller, seller_id = seller, true)
    AND nvl2(brand, brand_id = brand, true)
    AND nvl2(category, category_id = category, true)
