"""Reconciliation checks between orders and their lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import month_of
from orderloom.functions.money import to_money
from orderloom.model.business import FOCUS_START
from orderloom.operators.sales_lines import ORDER_KEY
from orderloom.quality.profile import line_count_metrics, aggregate_lines_per_order
from orderloom.sources.tables import Source, open_tables


def orphan_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return lines that match no order on id and date, so they can be repaired.

    ``reason`` is ``date_drift`` if the order exists with a different date, otherwise ``missing_order``.
    """
    tables = open_tables(spark, source)
    lines = tables["order_item"].withColumnRenamed("order_date", "line_order_date")
    headers = tables["shop_order"].select(
        "order_id", F.col("order_date").alias("header_order_date")
    )
    reason = F.when(F.col("header_order_date").isNull(), "missing_order").otherwise(
        "date_drift"
    )
    return (
        lines.join(headers, "order_id", "left")
        .where(~F.col("line_order_date").eqNullSafe(F.col("header_order_date")))
        .select(
            "order_item_id",
            "order_id",
            "line_order_date",
            "header_order_date",
            "subtotal",
        )
        .withColumn("reason", reason)
    )


def mismatched_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose stored total differs from the sum of their lines. Orders with no lines are excluded."""
    tables = open_tables(spark, source)
    return (
        tables["shop_order"]
        .select(*ORDER_KEY, "total_amount")
        .join(aggregate_lines_per_order(tables["order_item"]), ORDER_KEY)
        .where(F.col("total_amount") != F.col("item_total"))
        .withColumn("difference", to_money(F.col("total_amount") - F.col("item_total")))
    )


def validate_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of post-load checks: row counts, lines per order, orphans, mismatched totals and March orders.

    All metrics are computed in a single pass over each fact table. Failures are reported, not raised.
    """
    tables = open_tables(spark, source)
    orders = tables["shop_order"].select(
        *ORDER_KEY, "total_amount", F.lit(True).alias("is_order")
    )
    is_orphan = F.col("is_order").isNull()
    return orders.join(
        aggregate_lines_per_order(tables["order_item"]), ORDER_KEY, "full"
    ).agg(
        F.count("is_order").alias("order_count"),
        F.zeroifnull(F.sum("line_count")).alias("order_item_count"),
        *line_count_metrics(),
        F.zeroifnull(F.sum(F.when(is_orphan, F.col("line_count")))).alias(
            "orphan_order_items"
        ),
        F.count_if(F.col("total_amount") != F.col("item_total")).alias(
            "mismatched_totals"
        ),
        F.count_if(~is_orphan & (month_of("order_date") == FOCUS_START)).alias(
            "march_orders"
        ),
    )
