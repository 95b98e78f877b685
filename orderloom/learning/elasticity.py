"""Estimate the price elasticity of demand."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import month_of
from orderloom.functions.money import from_cents, ratio
from orderloom.model.business import SEASON_END, SEASON_START
from orderloom.operators.sales_lines import revenue_lines, aggregate_lines
from orderloom.sources.tables import Source, open_tables


def estimate_price_elasticity(
    spark: SparkSession,
    source: Source,
    *,
    start: date = SEASON_START,
    end: date = SEASON_END
) -> DataFrame:
    """Estimate, per category, the percentage change in daily units for a one percent rise in a product's price.

    This is the slope of log units on log price over product-months, with product fixed effects, so only
    within-product price changes contribute. Products whose price never changed are excluded.
    """
    lines = revenue_lines(open_tables(spark, source), start, end).where(
        "quantity > 0 AND cents > 0"
    )
    observations = aggregate_lines(
        lines, "category_id", "product_id", month_of("order_date").alias("month")
    )
    log_price = F.log("price")
    log_units = F.log(F.col("quantity") / F.dayofmonth(F.last_day("month")))
    return (
        observations.withColumn("price", ratio(from_cents("cents"), "quantity"))
        .groupBy("category_id", "product_id")
        .agg(
            F.count("*").alias("months"),
            (F.covar_pop(log_price, log_units) * F.count(log_price)).alias(
                "co_movement"
            ),
            (F.var_pop(log_price) * F.count(log_price)).alias("price_movement"),
            (F.min("price") < F.max("price")).alias("was_repriced"),
        )
        .where("was_repriced")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("months").alias("observation_count"),
            F.try_divide(F.sum("co_movement"), F.sum("price_movement")).alias(
                "elasticity"
            ),
        )
    )
