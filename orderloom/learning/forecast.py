"""Forecast daily demand per category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import day_of, explode_date_range
from orderloom.model.business import HOLDOUT_START, SEASON_END, SEASON_START
from orderloom.operators.sales_lines import revenue_lines
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, open_tables

# Each day's ratio to its weekday median is clipped to this range, to limit how promotions and holidays skew the trend.
TREND_CLIP = (0.75, 1.25)


def _fit_market_baseline(series: DataFrame) -> DataFrame:
    """Return the expected market-wide units for each day: the weekday median times a linear trend.

    The windows here operate on only one row per day.
    """
    daily_totals = series.groupBy("day").agg(F.sum("known_units").alias("total"))
    with_median_df = daily_totals.withColumn(
        "usual", F.median("total").over(Window.partitionBy(F.dayofweek("day")))
    )
    ratio = F.try_divide("total", "usual")
    clipped = F.when(ratio < TREND_CLIP[0], TREND_CLIP[0]).when(
        ratio > TREND_CLIP[1], TREND_CLIP[1]
    )
    level = clipped.otherwise(ratio)
    epoch_day = F.unix_date("day")
    global_window = Window.partitionBy()
    trend = (
        F.regr_intercept(level, epoch_day).over(global_window)
        + F.regr_slope(level, epoch_day).over(global_window) * epoch_day
    )
    return with_median_df.select(
        "day", (F.col("usual") * F.coalesce(trend, F.lit(1.0))).alias("market")
    )


def forecast_category_demand(
    spark: SparkSession,
    source: Source,
    *,
    history_start: date = SEASON_START,
    forecast_start: date = HOLDOUT_START,
    forecast_end: date = SEASON_END,
) -> DataFrame:
    """Forecast each category's daily units from its history, alongside a historical mean baseline and the actuals.

    A single category is too noisy to estimate weekly seasonality or a trend, so both are fitted on the whole market
    and scaled by each category's median share. Data from ``forecast_start`` onward is not used for fitting.
    """
    daily_sales = materialize(
        revenue_lines(open_tables(spark, source), history_start, forecast_end)
        .groupBy("category_id", day_of("order_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    is_history = F.col("day") < forecast_start
    categories = daily_sales.where(is_history).select("category_id").distinct()
    series = (
        categories.withColumn(
            "day", explode_date_range(history_start, forecast_end - timedelta(days=1))
        )
        .join(daily_sales, ["category_id", "day"], "left")
        .fillna({"units": 0})
        .withColumn("known_units", F.when(is_history, F.col("units")))
    )
    category_window = Window.partitionBy("category_id")
    baseline = F.avg("known_units").over(category_window)
    forecast = F.median(F.try_divide("known_units", "market")).over(
        category_window
    ) * F.col("market")
    return (
        series.join(F.broadcast(_fit_market_baseline(series)), "day")
        .select(
            "category_id",
            F.col("day").alias("forecast_date"),
            F.col("units").alias("actual_units"),
            baseline.alias("baseline_units"),
            F.greatest(F.coalesce(forecast, baseline), F.lit(0.0)).alias(
                "forecast_units"
            ),
        )
        .where(F.col("forecast_date") >= forecast_start)
    )
