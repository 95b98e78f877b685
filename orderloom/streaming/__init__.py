"""Streaming jobs that update tables incrementally as message files arrive.

These jobs use no watermarks because late messages must never be dropped: results are independent of
row order and batch boundaries.
"""

from orderloom.streaming.ingest import stream_ingest_order_items
from orderloom.streaming.matching import stream_match_lines_to_orders
from orderloom.streaming.revenue import stream_daily_revenue
from orderloom.streaming.statuses import (
    stream_order_status_summary,
    stream_unpaid_order_alerts,
)
from orderloom.streaming.trending import stream_trending_products

__all__ = [
    "stream_daily_revenue",
    "stream_ingest_order_items",
    "stream_match_lines_to_orders",
    "stream_order_status_summary",
    "stream_trending_products",
    "stream_unpaid_order_alerts",
]
