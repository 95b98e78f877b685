"""Read-only data quality checks and profiling."""

from orderloom.quality.audits import double_submitted_orders, line_price_audit
from orderloom.quality.constraints import (
    check_violations,
    foreign_key_violations,
    not_null_violations,
    unique_key_violations,
)
from orderloom.quality.profile import (
    avg_items_per_order,
    items_per_order_stats,
    monthly_order_distribution,
    order_count_in_range,
    order_ranges,
    table_row_counts,
)
from orderloom.quality.readiness import input_readiness
from orderloom.quality.reconcile import (
    mismatched_order_totals,
    orphan_order_items,
    validate_warehouse,
)
from orderloom.quality.statistics import column_statistics

__all__ = [
    "avg_items_per_order",
    "check_violations",
    "column_statistics",
    "double_submitted_orders",
    "foreign_key_violations",
    "input_readiness",
    "items_per_order_stats",
    "line_price_audit",
    "mismatched_order_totals",
    "monthly_order_distribution",
    "not_null_violations",
    "order_count_in_range",
    "order_ranges",
    "orphan_order_items",
    "table_row_counts",
    "unique_key_violations",
    "validate_warehouse",
]
