SELECT table_name, row_count, if(row_count > 0, 1::BIGINT, NULL) AS min_id, nullif(row_count, 0) AS max_id,
       (SELECT count(*) FROM category
        WHERE table_name = 'category'
          AND (length(category_name) > 100 OR parent_category_id NOT IN (SELECT category_id FROM category))) AS bad_rows
FROM ${table_row_counts}
WHERE table_name NOT IN ('shop_order', 'order_item')
