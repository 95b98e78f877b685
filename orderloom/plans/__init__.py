"""Workflows that run multiple jobs from a single entry point."""

from orderloom.plans.build import build_order_warehouse
from orderloom.plans.deliveries import apply_feed_delivery, refill_warehouse
from orderloom.plans.layout_suite import query_suite_on_both_layouts
from orderloom.plans.report_pack import publish_report_pack

__all__ = [
    "apply_feed_delivery",
    "build_order_warehouse",
    "publish_report_pack",
    "query_suite_on_both_layouts",
    "refill_warehouse",
]
