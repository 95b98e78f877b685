"""Recompute order totals from order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model.companions import CORRECTED_ORDERS
from orderloom.model.tables import ORDER
from orderloom.sources.tables import Source, Target, open_tables, open_target


def with_totals_from_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Set ``total_amount`` to the sum of the order's line subtotals, joining on ``order_id``.

    An order keeps its existing total if it has no lines or the sum would overflow the column type.
    """
    line_sums = lines.groupBy("order_id").agg(F.sum("subtotal").alias("_line_sum"))
    recomputed_total = F.col("_line_sum").try_cast(
        orders.schema["total_amount"].dataType
    )
    return (
        orders.join(line_sums, "order_id", "left")
        .withColumn("total_amount", F.coalesce(recomputed_total, F.col("total_amount")))
        .select(orders.columns)
    )


def backfill_order_totals(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write a copy of the orders with totals recomputed from their lines and the originals in ``previous_total``."""
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    orders = tables["shop_order"].select(
        *ORDER.columns, F.col("total_amount").alias("previous_total")
    )
    with warehouse.change() as txn:
        txn.replace(
            CORRECTED_ORDERS, with_totals_from_lines(orders, tables["order_item"])
        )
    return warehouse[CORRECTED_ORDERS]
