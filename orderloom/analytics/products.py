"""Product analytics: ABC revenue classification and days of stock cover."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.functions.money import sum_cents_as_money, to_money, ratio
from orderloom.model.business import SEASON_END
from orderloom.operators.ordered import OrderedRows
from orderloom.operators.sales_lines import revenue_lines
from orderloom.sources.tables import Source, open_tables

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
REVENUE_CLASS_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_REVENUE_CLASS = "C"
SALES_RATE_DAYS = 30


def product_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all products with sales by revenue and classify them as A, B or C by cumulative revenue share."""
    product_revenue = (
        revenue_lines(open_tables(spark, source))
        .groupBy("product_id")
        .agg(sum_cents_as_money().alias("revenue"))
    )
    by_revenue = OrderedRows.sort(
        product_revenue.withColumn("negated", -F.col("revenue")),
        ["negated", "product_id"],
    )
    total = by_revenue.rows.agg(F.sum("revenue")).scalar()
    prior_sum = F.col("running") - F.col("revenue")
    classes = [
        F.when(prior_sum * 100 < total * percent, name)
        for name, percent in REVENUE_CLASS_THRESHOLDS.items()
    ]
    ranked = by_revenue.with_running_sum("revenue_rank", F.lit(1)).with_running_sum(
        "running", F.col("revenue")
    )
    return ranked.rows.select(
        "product_id",
        "revenue",
        "revenue_rank",
        to_money("running").alias("running_revenue"),
        F.coalesce(*classes, F.lit(DEFAULT_REVENUE_CLASS)).alias("revenue_class"),
    )


def product_stock_cover(
    spark: SparkSession, source: Source, *, as_of: date = SEASON_END
) -> DataFrame:
    """Compute each product's days of stock cover from its sales rate in the 30 days before ``as_of``."""
    tables = open_tables(spark, source)
    is_recent = F.col("order_date") >= timestamp_ntz_literal(
        as_of - timedelta(days=SALES_RATE_DAYS)
    )
    sales = (
        revenue_lines(tables, end=as_of)
        .groupBy("product_id")
        .agg(
            F.sum(F.when(is_recent, F.col("quantity"))).alias("units"),
            F.max("order_date").alias("last_sold_at"),
        )
    )
    days_of_cover = ratio(F.col("stock_qty").cast("long") * SALES_RATE_DAYS, "units")
    return (
        tables["product"]
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            "seller_id",
            "stock_qty",
            F.zeroifnull("units").alias("units_30d"),
            F.when(F.col("units") > 0, days_of_cover).alias("days_of_cover"),
            "last_sold_at",
        )
    )
