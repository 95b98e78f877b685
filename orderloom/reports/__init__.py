"""Sales queries, parameterised reports and the tables published from them."""

from orderloom.reports.mart import order_line_mart
from orderloom.reports.periodic import (
    daily_revenue_report,
    monthly_revenue_report,
    order_status_summary,
    seller_performance_report,
    top_products_per_brand,
)
from orderloom.reports.refresh import refresh_monthly_revenue
from orderloom.reports.rollups import category_tree_revenue, revenue_cube
from orderloom.reports.sales import (
    highest_value_order,
    items_by_product,
    orders_by_seller_and_date,
    product_monthly_revenue,
    products_sold_per_seller,
    revenue_per_month,
    seller_sales_in_period,
    top_products_by_quantity,
)
from orderloom.reports.snapshots import (
    read_snapshots,
    snapshot_history,
    snapshot_monthly_revenue,
    take_revenue_snapshot,
)
from orderloom.reports.sql_functions import filtered_revenue_report_from_sql

__all__ = [
    "category_tree_revenue",
    "daily_revenue_report",
    "filtered_revenue_report_from_sql",
    "highest_value_order",
    "items_by_product",
    "monthly_revenue_report",
    "order_line_mart",
    "order_status_summary",
    "orders_by_seller_and_date",
    "product_monthly_revenue",
    "products_sold_per_seller",
    "read_snapshots",
    "refresh_monthly_revenue",
    "revenue_cube",
    "revenue_per_month",
    "seller_performance_report",
    "seller_sales_in_period",
    "snapshot_history",
    "snapshot_monthly_revenue",
    "take_revenue_snapshot",
    "top_products_by_quantity",
    "top_products_per_brand",
]
