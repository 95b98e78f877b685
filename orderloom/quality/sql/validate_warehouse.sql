SELECT (SELECT count(*) FROM shop_order) AS order_count,
       (SELECT count(*) FROM order_item) AS order_item_count,
       *,
       (SELECT count(*) FROM ${orphan_order_items}) AS orphan_order_items,
       (SELECT count(*) FROM ${mismatched_order_totals}) AS mismatched_totals,
       ${order_count_in_range} AS march_orders
FROM ${items_per_order_stats}
