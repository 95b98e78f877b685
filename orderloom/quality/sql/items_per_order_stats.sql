SELECT min(line_count) AS min_items, max(line_count) AS max_items,
       ((200 * sum(line_count) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(18, 2) AS avg_items
FROM ${lines_per_order}
