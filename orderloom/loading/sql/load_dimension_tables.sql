SELECT table_name, count(id) AS rows_written, row_count - count(id) AS rows_rejected
FROM ${table_row_counts} LEFT JOIN ${loadable_dimension_rows} USING (table_name)
WHERE table_name NOT IN ('shop_order', 'order_item')
GROUP BY table_name, row_count
