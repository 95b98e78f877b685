"""Detect anomalies in each seller's daily revenue, relative to that seller's own baseline."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import day_of, explode_date_range
from orderloom.functions.money import money_or_zero
from orderloom.model.business import SEASON_END, SEASON_START
from orderloom.operators.sales_lines import (
    ORDER_KEY,
    get_revenue_lines_by_order,
    sales_metrics,
    aggregate_lines,
)
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, open_tables

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
# Residuals from the weekday median are clipped to this many standard deviations before fitting the trend.
TREND_CLIP = 2.0


def _build_daily_series(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Build each seller's daily revenue series from its first sale onward, zero-filling days without sales."""
    daily_sales = materialize(
        aggregate_lines(lines, *ORDER_KEY, "seller_id")
        .groupBy("seller_id", day_of("order_date").alias("report_date"))
        .agg(*sales_metrics())
    )
    median_order_value = F.median(F.abs("revenue") / F.col("order_count"))
    return (
        daily_sales.groupBy("seller_id")
        .agg(
            F.min("report_date").alias("first_day"),
            median_order_value.alias("order_value"),
        )
        .withColumn("report_date", explode_date_range(start, end - timedelta(days=1)))
        .where(F.col("report_date") >= F.col("first_day"))
        .join(daily_sales, ["seller_id", "report_date"], "left")
        .withColumn("revenue", money_or_zero("revenue"))
    )


def _fit_revenue_baseline(series: DataFrame) -> DataFrame:
    """Add ``expected_revenue`` and ``score``, the robust z-score of the residual.

    The model is a weekday median plus a linear trend, fitted on the square root of revenue to stabilize the
    variance across high- and low-volume days. Each window partition holds one seller's daily rows.
    """
    seller_window = Window.partitionBy("seller_id")
    weekday_window = Window.partitionBy("seller_id", F.dayofweek("report_date"))
    sqrt_revenue = F.signum("revenue") * F.sqrt(F.abs("revenue"))
    epoch_day = F.unix_date("report_date")

    def estimate_sigma(residual: Column) -> Column:
        # Low-volume sellers have a near-zero MAD, so apply a floor: one typical order more or less is not an anomaly.
        return F.greatest(
            MAD_TO_SIGMA * F.median(F.abs(residual)).over(seller_window),
            F.sqrt("order_value"),
        )

    clip_limit = F.col("limit")
    clipped = F.col("clipped")
    fitted = F.col("fitted")
    trend = (
        F.regr_intercept(clipped, epoch_day).over(seller_window)
        + F.regr_slope(clipped, epoch_day).over(seller_window) * epoch_day
    )
    return (
        series.withColumn("usual", F.median(sqrt_revenue).over(weekday_window))
        .withColumn("limit", TREND_CLIP * estimate_sigma(sqrt_revenue - F.col("usual")))
        .withColumn(
            "clipped",
            F.greatest(-clip_limit, F.least(clip_limit, sqrt_revenue - F.col("usual"))),
        )
        .withColumn("fitted", F.col("usual") + F.zeroifnull(trend))
        .withColumn(
            "expected_revenue", F.round(F.pow(F.greatest(fitted, F.lit(0.0)), 2), 2)
        )
        .withColumn(
            "score",
            F.round(
                F.zeroifnull(
                    F.try_divide(
                        sqrt_revenue - fitted, estimate_sigma(sqrt_revenue - fitted)
                    )
                ),
                4,
            ),
        )
    )


def detect_seller_revenue_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    start: date = SEASON_START,
    end: date = SEASON_END,
    threshold: float = 3.5
) -> DataFrame:
    """Compare each seller's daily revenue with its trend and weekly seasonality, and flag anomalous days.

    ``anomaly`` is ``drop`` if the score is below ``-threshold``, which suggests a failed load, ``spike`` if it
    is above ``threshold``, which suggests a duplicate load or unusual sales activity, and null otherwise.
    """
    lines = get_revenue_lines_by_order(open_tables(spark, source), start, end)
    anomaly = F.when(F.col("score") < -threshold, "drop").when(
        F.col("score") > threshold, "spike"
    )
    return _fit_revenue_baseline(_build_daily_series(lines, start, end)).select(
        "seller_id",
        "report_date",
        "revenue",
        "expected_revenue",
        "score",
        anomaly.alias("anomaly"),
    )
