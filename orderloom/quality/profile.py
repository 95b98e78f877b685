"""Summary metrics for sanity-checking the volume and distribution of a load."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import month_of
from orderloom.functions.money import to_money, sum_money, ratio
from orderloom.model.business import FOCUS_END, FOCUS_START
from orderloom.model.tables import STORED_TABLES
from orderloom.operators.frames import cross_join_summaries, union_with_label
from orderloom.operators.partitions import filter_by_date_range
from orderloom.operators.sales_lines import ORDER_KEY
from orderloom.sources.tables import Source, Tables, open_tables

STORED_TABLE_NAMES = tuple(table.name for table in STORED_TABLES)


def aggregate_lines_per_order(lines: DataFrame) -> DataFrame:
    """Compute ``line_count`` and ``item_total`` per order id and date, whether or not a matching order exists."""
    return lines.groupBy(ORDER_KEY).agg(
        F.count("*").alias("line_count"), sum_money("subtotal").alias("item_total")
    )


def line_count_metrics() -> list[Column]:
    """Return min, max and mean aggregate expressions for ``line_count``, ignoring nulls."""
    return [
        F.min("line_count").alias("min_items"),
        F.max("line_count").alias("max_items"),
        ratio(F.sum("line_count"), F.count("line_count")).alias("avg_items"),
    ]


def _order_range_metrics() -> list[Column]:
    return [
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
        to_money(F.min("total_amount")).alias("min_total"),
        to_money(F.max("total_amount")).alias("max_total"),
    ]


def compute_load_profile(tables: Tables) -> DataFrame:
    """Return one row with fact table row counts, lines per order, date and total ranges, and gross value."""
    order_stats = tables["shop_order"].agg(
        F.count("*").alias("order_count"),
        *_order_range_metrics(),
        sum_money("total_amount").alias("gross_value"),
    )
    line_stats = tables["order_item"].agg(F.count("*").alias("order_item_count"))
    return cross_join_summaries(order_stats, line_stats).select(
        "order_count",
        "order_item_count",
        ratio("order_item_count", "order_count").alias("avg_items_per_order"),
        *order_stats.drop("order_count").columns,
    )


def table_row_counts(
    spark: SparkSession,
    source: Source,
    *,
    table_names: Sequence[str] = STORED_TABLE_NAMES
) -> DataFrame:
    """Count the rows in each table."""
    tables = open_tables(spark, source)
    counts = {
        name: tables[name].agg(F.count("*").alias("row_count")) for name in table_names
    }
    return union_with_label("table_name", counts)


def avg_items_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return total lines divided by total orders (including orders with no lines), or null if there are no orders."""
    return compute_load_profile(open_tables(spark, source)).select(
        "avg_items_per_order"
    )


def order_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the min and max order date and order total."""
    return open_tables(spark, source)["shop_order"].agg(*_order_range_metrics())


def items_per_order_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the min, max and mean line count for orders with at least one line."""
    return aggregate_lines_per_order(open_tables(spark, source)["order_item"]).agg(
        *line_count_metrics()
    )


def order_count_in_range(
    spark: SparkSession,
    source: Source,
    *,
    start: date = FOCUS_START,
    end: date = FOCUS_END
) -> DataFrame:
    """Count orders from ``start`` (inclusive) to ``end`` (exclusive)."""
    orders = filter_by_date_range(open_tables(spark, source)["shop_order"], start, end)
    return orders.agg(F.count("*").alias("order_count"))


def monthly_order_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly order count and gross value across all statuses, to help spot out-of-range dates."""
    return (
        open_tables(spark, source)["shop_order"]
        .groupBy(month_of("order_date").alias("month"))
        .agg(
            F.count("*").alias("orders"), sum_money("total_amount").alias("gross_value")
        )
        .orderBy("month")
    )
