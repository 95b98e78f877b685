"""Warehouse ingestion: bulk loads, and incremental feeds that are validated, merged and quarantined.

Every job can be interrupted at any point and rerun without losing or duplicating rows. Feeds are validated
against the target's tables where they exist, so load customers and products first, then orders, then order lines.
"""

from orderloom.loading.bulk import load_dimension_tables, load_fact_tables
from orderloom.loading.customers import register_customers
from orderloom.loading.lines import append_order_items, assign_surrogate_keys
from orderloom.loading.orders import quarantine_order_feed, upsert_orders
from orderloom.loading.products import conform_product_records, upsert_product_catalog
from orderloom.loading.reload import reload_facts_in_batches
from orderloom.loading.resets import feed_status, reset_facts, reset_warehouse
from orderloom.loading.totals import backfill_order_totals

__all__ = [
    "append_order_items",
    "assign_surrogate_keys",
    "backfill_order_totals",
    "conform_product_records",
    "feed_status",
    "load_dimension_tables",
    "load_fact_tables",
    "quarantine_order_feed",
    "register_customers",
    "reload_facts_in_batches",
    "reset_facts",
    "reset_warehouse",
    "upsert_orders",
    "upsert_product_catalog",
]
