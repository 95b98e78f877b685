"""A daily revenue report, updated incrementally from a stream of order lines."""

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.dates import day_of, month_of
from orderloom.functions.money import from_cents
from orderloom.model.tables import LINE, ORDER
from orderloom.operators.frames import union_all
from orderloom.operators.partitions import (
    ORDER_MONTH,
    rebalance_for_write,
    filter_by_days,
    collect_partition_values,
)
from orderloom.operators.sales_lines import ORDER_KEY, aggregate_revenue_per_order
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Folder, Target, open_tables, open_target
from orderloom.sources.warehouse import Draft
from orderloom.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

DAILY_REVENUE_TABLE = "live_daily_revenue"
DAILY_REVENUE_SCHEMA = "report_date date, order_count long, units_sold long, revenue decimal(18,2), order_month date"
COUNTED_ORDERS_TABLE = "live_daily_revenue_order"
COUNTED_ORDERS_SCHEMA = "order_id long, order_date timestamp_ntz, order_day date"
ORDER_DAY = "order_day"
METRIC_COLUMNS = ["order_count", "units_sold", "revenue"]


def _merge_revenue_batch(draft: Draft, lines: DataFrame, source: Folder) -> None:
    """Add a batch's metrics to the daily totals. An order adds to ``order_count`` only in its first batch."""
    days = set(collect_partition_values(lines, day_of("order_date"))) - {None}
    if not days:
        return
    tables = open_tables(draft.spark, source)
    order_keys = lines.select(ORDER_KEY).distinct()
    batch_orders = filter_by_days(tables[ORDER.name], days).join(
        order_keys, ORDER_KEY, "left_semi"
    )
    counted_orders = draft.read_partitions(COUNTED_ORDERS_TABLE, days).join(
        order_keys, ORDER_KEY, "left_semi"
    )
    order_totals = aggregate_revenue_per_order(
        ChainMap({LINE.name: lines, ORDER.name: batch_orders}, tables)
    ).join(
        counted_orders.select(*ORDER_KEY, F.lit(0).alias("order_count")),
        ORDER_KEY,
        "left",
    )

    with staged(draft.spark, order_totals.fillna({"order_count": 1})) as orders:
        new_orders = orders.where(F.col("order_count") == 1).withColumn(
            ORDER_DAY, day_of("order_date")
        )
        draft.append(
            COUNTED_ORDERS_TABLE,
            rebalance_for_write(new_orders, ORDER_DAY, ["order_date"]),
        )

        deltas = orders.select(
            day_of("order_date").alias("report_date"),
            "order_count",
            F.col("quantity").alias("units_sold"),
            from_cents("cents").alias("revenue"),
            month_of("order_date").alias(ORDER_MONTH),
        )
        months = collect_partition_values(deltas, ORDER_MONTH)
        by_day = union_all(
            [draft.read_partitions(DAILY_REVENUE_TABLE, months), deltas]
        ).groupBy(ORDER_MONTH, "report_date")
        daily_totals = by_day.agg(
            *[F.sum(metric).alias(metric) for metric in METRIC_COLUMNS]
        )
        draft.replace_partitions(DAILY_REVENUE_TABLE, months, daily_totals)


def stream_daily_revenue(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain daily order counts, units and revenue, updating past days when lines arrive late.

    Each batch reads only the orders for its own dates, however far apart, and rewrites only the affected months.
    """
    warehouse = open_target(spark, target)
    with warehouse.change() as draft:
        draft.create(
            DAILY_REVENUE_TABLE, StructType.fromDDL(DAILY_REVENUE_SCHEMA), ORDER_MONTH
        )
        draft.create(
            COUNTED_ORDERS_TABLE, StructType.fromDDL(COUNTED_ORDERS_SCHEMA), ORDER_DAY
        )
    lines = read_stream(spark, source, LINE, pace).drop("unit_price", "created_at")
    run_stream(
        lines,
        warehouse,
        "daily_revenue",
        partial(_merge_revenue_batch, source=source),
        pace,
    )
    return warehouse[DAILY_REVENUE_TABLE].drop(ORDER_MONTH).orderBy("report_date")
