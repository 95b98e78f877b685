"""Incrementally refresh the stored monthly revenue table with late payments, cancellations and returns."""

from collections import ChainMap
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.dates import month_of, month_start
from orderloom.functions.money import money_or_zero
from orderloom.model.companions import APPLIED_STATUSES, MONTHLY_REVENUE
from orderloom.operators.frames import union_all
from orderloom.operators.messages import (
    VERSION_COLUMNS,
    get_unapplied_updates,
    get_latest_per_key,
    filter_status_messages,
)
from orderloom.operators.partitions import in_partitions, collect_partition_values
from orderloom.operators.sales_lines import aggregate_revenue_per_order
from orderloom.reports.periodic import aggregate_revenue_by_month
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Source, Tables, Target, open_tables, open_target
from orderloom.sources.warehouse import Draft

REVENUE_SCHEMA = "month_start date, order_count long, units_sold long, revenue decimal(18,2), previous_revenue decimal(18,2)"


def _apply_status_updates(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    updates = statuses.select("order_id", F.col("status").alias("newer_status"))
    joined = orders.join(updates, "order_id", "left")
    return joined.withColumn("status", F.coalesce("newer_status", "status")).drop(
        "newer_status"
    )


def restate_months(txn: Draft, tables: Tables, months: Collection[date]) -> None:
    """Recompute the partitions for ``months``, keeping their stored revenue as ``previous_revenue``."""
    txn.create(MONTHLY_REVENUE, StructType.fromDDL(REVENUE_SCHEMA), "month_start")
    if not months:
        return
    orders = aggregate_revenue_per_order(
        tables, min(months), month_start(max(months) + timedelta(days=31))
    )
    recomputed = aggregate_revenue_by_month(
        orders.where(month_of("order_date").isin(*months))
    )
    stored = txn[MONTHLY_REVENUE].where(in_partitions("month_start", months))
    restated = recomputed.join(
        stored.select("month_start", F.col("revenue").alias("stored")),
        "month_start",
        "full",
    )
    txn.replace_partitions(
        MONTHLY_REVENUE,
        months,
        restated.select(
            "month_start",
            F.zeroifnull("order_count").alias("order_count"),
            F.zeroifnull("units_sold").alias("units_sold"),
            money_or_zero("revenue").alias("revenue"),
            money_or_zero("stored").alias("previous_revenue"),
        ),
    )


def refresh_monthly_revenue(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Apply status updates from the order feed to the stored monthly revenue and return the restated table.

    The first run initializes the table from the current orders. After that, only months containing
    an order with a newer message are recomputed. The latest status of each order is persisted,
    so the refresh is idempotent and tolerates out-of-order messages.
    """
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    messages = filter_status_messages(tables["order_feed"])
    if MONTHLY_REVENUE not in warehouse:
        with warehouse.change() as txn:
            initial_revenue = aggregate_revenue_by_month(
                aggregate_revenue_per_order(tables)
            )
            txn.replace(
                MONTHLY_REVENUE,
                initial_revenue.withColumn("previous_revenue", F.col("revenue")),
                "month_start",
            )

    updates = get_unapplied_updates(
        messages, warehouse.get(APPLIED_STATUSES), "order_id", VERSION_COLUMNS
    )
    with staged(spark, updates) as updates, warehouse.change() as txn:
        all_statuses = (
            union_all([txn[APPLIED_STATUSES], updates])
            if APPLIED_STATUSES in txn
            else updates
        )
        latest_statuses = txn.replace(
            APPLIED_STATUSES,
            get_latest_per_key(all_statuses, "order_id", VERSION_COLUMNS),
        )
        months = collect_partition_values(
            tables["shop_order"].join(updates, "order_id", "left_semi"),
            month_of("order_date"),
        )
        restate_months(
            txn,
            ChainMap(
                {
                    "shop_order": _apply_status_updates(
                        tables["shop_order"], latest_statuses
                    )
                },
                tables,
            ),
            months,
        )
    return warehouse[MONTHLY_REVENUE]
