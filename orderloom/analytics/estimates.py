"""Sketch-based approximate aggregations that trade a small error for a much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import day_of, month_of
from orderloom.operators.heavy_hitters import estimate_heavy_hitters
from orderloom.operators.sales_lines import revenue_lines
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Target, open_tables, open_target

DAILY_SUMMARIES_TABLE = "seller_daily_customers"

# HyperLogLog with 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_customers_per_period(summaries: DataFrame) -> DataFrame:
    """Merge daily summaries into a distinct customer estimate per seller and period. Requires a ``period`` column."""
    return summaries.groupBy("seller_id", "period").agg(
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )


def approx_seller_customers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Estimate each seller's distinct customers per month and overall, from stored daily summaries.

    The summaries are persisted in the target, so ``estimate_customers_per_period`` can merge any date range.
    """
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    daily_summaries = (
        revenue_lines(tables)
        .groupBy("seller_id", day_of("order_date").alias("day"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("customer_id", SKETCH_REGISTER_BITS).alias("customers"),
        )
    )
    with warehouse.change() as transaction:
        transaction.replace(DAILY_SUMMARIES_TABLE, daily_summaries)
    periods = F.explode(F.array(F.date_format("day", "yyyy-MM"), F.lit("all")))
    return estimate_customers_per_period(
        warehouse[DAILY_SUMMARIES_TABLE].withColumn("period", periods)
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of the order total per month and status."""
    estimates = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        open_tables(spark, source)["shop_order"]
        .groupBy(month_of("order_date").alias("month_start"), "status")
        .agg(
            F.count("*").alias("order_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, *, min_share: float = 0.002
) -> DataFrame:
    """Estimate units sold for each month's heavy-hitter products in a single pass, regardless of catalogue size.

    Reports every product with at least ``min_share`` of a month's units and none below ``0.75 * min_share``.
    Estimates undercount by at most ``min_share / 8`` of the month's units.
    """
    lines = open_tables(spark, source)["order_item"].where(F.col("quantity") > 0)
    units = lines.select(
        F.unix_date(month_of("order_date")), "product_id", "quantity"
    ).toDF("group", "item", "weight")
    summary = materialize(estimate_heavy_hitters(units, counters=round(8 / min_share)))
    totals = summary.where(F.col("item").isNull()).select(
        "group", F.col("weight").alias("month_units")
    )
    return (
        summary.dropna(subset="item")
        .join(totals, "group")
        .where(F.col("weight") >= F.col("month_units") * (0.75 * min_share))
        .select(
            F.date_from_unix_date(F.col("group").cast("int")),
            "item",
            "weight",
            "month_units",
        )
        .toDF("month_start", "product_id", "approx_units", "month_units")
    )
