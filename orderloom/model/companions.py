"""Auxiliary tables and metadata that jobs maintain for a table, valid only for its current rows and cleared with them."""

from typing import NamedTuple

from orderloom.model.declarations import Table
from orderloom.model.tables import CUSTOMER, FACTS, LINE, ORDER, PRODUCT


class FeedLogTables(NamedTuple):
    """Names of the log tables for feed messages that are applied, permanently rejected, or awaiting parent rows."""

    applied: str
    quarantine: str
    waiting: str


CUSTOMER_LOGS = FeedLogTables(
    "customer_feed_registered", "customer_feed_quarantine", "customer_feed_waiting"
)
PRODUCT_LOGS = FeedLogTables(
    "product_feed_applied", "product_feed_quarantine", "product_feed_waiting"
)
ORDER_LOGS = FeedLogTables(
    "order_feed_applied", "order_feed_quarantine", "order_feed_waiting"
)
LINE_LOGS = FeedLogTables(
    "order_item_feed_appended", "order_item_feed_quarantine", "order_item_feed_waiting"
)
FEED_LOGS = {
    CUSTOMER.name: CUSTOMER_LOGS,
    PRODUCT.name: PRODUCT_LOGS,
    ORDER.name: ORDER_LOGS,
    LINE.name: LINE_LOGS,
}

ACCEPTED_ORDER_MESSAGES = "order_feed_accepted"
APPLIED_STATUSES = "monthly_revenue_applied_status"
CORRECTED_ORDERS = "shop_order_corrected"
MONTHLY_REVENUE = "monthly_revenue"
ORDER_TOTALS = "order_total"
ORPHAN_REPORT = "orphan_order_item"
STATISTICS = "column_statistic"

BUILD_RESULTS_METADATA_KEY = "results of the build"
BUILD_STAGES_METADATA_KEY = "finished build stages"
FACT_LOAD_METADATA_KEY = "fact load"
MAX_TOTALS_METADATA_KEY = "largest total of each folder"
REVENUE_SOURCES_METADATA_KEY = "folders behind the monthly revenue"

FACT_DERIVED_TABLES = (
    ACCEPTED_ORDER_MESSAGES,
    APPLIED_STATUSES,
    CORRECTED_ORDERS,
    MONTHLY_REVENUE,
    ORDER_TOTALS,
    ORPHAN_REPORT,
    STATISTICS,
)
FACT_METADATA_KEYS = (
    BUILD_RESULTS_METADATA_KEY,
    BUILD_STAGES_METADATA_KEY,
    FACT_LOAD_METADATA_KEY,
    MAX_TOTALS_METADATA_KEY,
    REVENUE_SOURCES_METADATA_KEY,
)


def rejects_table_name(table: Table) -> str:
    return f"{table.name}_rejected"


def flat_table_name(fact: Table) -> str:
    return f"{fact.name}_flat"


def reload_staging_table_name(fact: Table) -> str:
    return f"{fact.name}_reloading"


def companion_table_names(table: Table) -> list[str]:
    fact_companions = (
        [flat_table_name(table), reload_staging_table_name(table), *FACT_DERIVED_TABLES]
        if table in FACTS
        else []
    )
    return [rejects_table_name(table), *FEED_LOGS.get(table.name, ()), *fact_companions]
