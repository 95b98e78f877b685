"""Promotion analytics: sales uplift and discount attribution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import day_of
from orderloom.functions.money import CENT, from_cents, percent_change
from orderloom.model.tables import STORED_MONEY
from orderloom.operators.frames import union_all
from orderloom.operators.sales_lines import revenue_lines, aggregate_lines
from orderloom.operators.tasks import compute_task_count
from orderloom.sources.tables import Source, Tables, open_tables


def _get_promotion_products(tables: Tables) -> DataFrame:
    """Return one row per promotion and eligible product, with the promotion's attributes."""
    links = tables["promotion_product"].select("promotion_id", "product_id").distinct()
    return links.join(tables["promotion"], "promotion_id")


def promotion_sales_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare sales of each promotion's products during the promotion with the preceding period of equal length.

    Lines are pre-aggregated by product and day before the join, so hot products do not cause skew.
    """
    tables = open_tables(spark, source)
    offers = _get_promotion_products(tables)
    daily_sales = aggregate_lines(
        revenue_lines(tables), "product_id", day_of("order_date").alias("day")
    )
    baseline_start = F.date_sub("start_date", F.date_diff("end_date", "start_date") + 1)
    sales = offers.join(daily_sales, "product_id").where(
        F.col("day").between(baseline_start, F.col("end_date"))
    )
    facts = [
        tables["promotion"].select("promotion_id"),
        offers.select("promotion_id", "product_id"),
        sales.select(
            "promotion_id",
            "quantity",
            "cents",
            (F.col("day") >= F.col("start_date")).alias("running"),
        ),
    ]

    def sum_for_period(column: str, during_promotion: bool) -> Column:
        return F.sum(
            F.when(F.col("running") == during_promotion, F.col(column)).otherwise(0)
        )

    return (
        union_all(facts)
        .groupBy("promotion_id")
        .agg(
            F.count("product_id").alias("product_count"),
            sum_for_period("quantity", during_promotion=True).alias("units_during"),
            from_cents(sum_for_period("cents", during_promotion=True)).alias(
                "revenue_during"
            ),
            sum_for_period("quantity", during_promotion=False).alias("units_before"),
            from_cents(sum_for_period("cents", during_promotion=False)).alias(
                "revenue_before"
            ),
        )
        .withColumn("uplift_pct", percent_change("units_during", "units_before"))
    )


def best_promotion_per_line(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each line to the active promotion with the largest discount, breaking ties by lowest id.

    A fixed amount applies once per line, and discounts are capped at the line's subtotal. Uses a shuffle hash join
    and repartitions by line id before aggregating, so no task sorts all lines of a hot product.
    """
    tables = open_tables(spark, source)
    discount_type = F.col("discount_type")
    value = F.col("discount_value")
    subtotal = F.col("subtotal")
    discount = F.when(
        discount_type == "percentage", F.round(subtotal * value * CENT, 2)
    ).otherwise(value)
    ranking_key = F.struct(
        (subtotal - F.least(discount, subtotal)).alias("net"), "promotion_id"
    )
    lines = tables["order_item"]
    offers = _get_promotion_products(tables).where(
        discount_type.isin("percentage", "fixed_amount")
    )
    return (
        lines.join(offers.hint("shuffle_hash"), "product_id")
        .where(day_of("order_date").between(F.col("start_date"), F.col("end_date")))
        .repartition(compute_task_count(lines), "order_item_id", "subtotal")
        .groupBy("order_item_id", "subtotal")
        .agg(F.count("*").alias("promotion_count"), F.min(ranking_key).alias("best"))
        .select(
            "order_item_id",
            "promotion_count",
            "best.promotion_id",
            (subtotal - F.col("best.net")).cast(STORED_MONEY).alias("discount"),
            F.col("best.net").cast(STORED_MONEY).alias("net_subtotal"),
        )
    )
