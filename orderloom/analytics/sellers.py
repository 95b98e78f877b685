"""Seller analytics: monthly growth, rolling revenue, and cancellation and return rates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    day_of,
    explode_date_range,
    month_of,
    months_overlapping,
)
from orderloom.functions.money import (
    sum_cents_as_money,
    from_cents,
    to_money,
    money_or_zero,
    percent_change,
    percent_of,
)
from orderloom.model.business import SEASON_END, SEASON_LAST_DAY, SEASON_START
from orderloom.operators.sales_lines import (
    ORDER_KEY,
    has_revenue_status,
    revenue_lines,
    get_sales_lines_by_order,
    aggregate_lines,
)
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, open_tables

REVENUE_WINDOW_DAYS = 7
CUSTOMER_WINDOW_DAYS = 28


def seller_monthly_growth(
    spark: SparkSession,
    source: Source,
    *,
    start: date = SEASON_START,
    end: date = SEASON_END
) -> DataFrame:
    """Compute revenue, growth, running total and rank in every month of a period for each seller with sales.

    Lines are pre-aggregated to one row per seller and month, which keeps the ``collect_list`` and window inputs small.
    """
    lines = revenue_lines(open_tables(spark, source), start, end)
    monthly_sales = aggregate_lines(
        lines, "seller_id", month_of("order_date").alias("month")
    )
    seller_window = Window.partitionBy("seller_id").orderBy("month_start")
    rank_window = Window.partitionBy("month_start").orderBy(F.desc("revenue"))
    return (
        monthly_sales.groupBy("seller_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("month", from_cents("cents")))
            ).alias("by_month")
        )
        .withColumn(
            "month_start",
            F.explode(F.lit(months_overlapping(start, end)).cast("array<date>")),
        )
        .select(
            "seller_id",
            "month_start",
            money_or_zero(F.col("by_month")[F.col("month_start")]).alias("revenue"),
        )
        .withColumns(
            {
                "growth_pct": percent_change(
                    "revenue", F.lag("revenue").over(seller_window)
                ),
                "running_revenue": to_money(F.sum("revenue").over(seller_window)),
                "rank_in_month": F.rank().over(rank_window).cast("long"),
            }
        )
    )


def _compute_daily_deltas(lines: DataFrame) -> DataFrame:
    """Compute revenue and the net change in active customers per seller and day.

    A customer becomes active on a purchase and expires 28 days after their last one. A running sum of
    these deltas gives exact distinct counts without exploding each purchase into 28 windows.
    """
    purchases = aggregate_lines(
        lines, "seller_id", "customer_id", day_of("order_date").alias("day")
    )
    next_purchase = F.lead("day").over(
        Window.partitionBy("seller_id", "customer_id").orderBy("day")
    )
    periods = purchases.withColumn(
        "lapse", F.least(F.date_add("day", CUSTOMER_WINDOW_DAYS), next_purchase)
    )
    deltas = periods.selectExpr(
        "seller_id",
        "stack(2, day, cents, 1, lapse, NULL, -1) AS (report_date, cents, step)",
    )
    return deltas.groupBy("seller_id", "report_date").agg(
        sum_cents_as_money().alias("amount"), F.sum("step").alias("step")
    )


def seller_rolling_revenue(
    spark: SparkSession,
    source: Source,
    *,
    from_date: date = SEASON_START,
    to_date: date = SEASON_LAST_DAY
) -> DataFrame:
    """Build a gap-filled daily series per seller, with rolling 7-day revenue and 28-day distinct customers.

    Includes every seller that ever had revenue. The rolling windows also cover data before ``from_date``.
    """
    deltas = materialize(
        _compute_daily_deltas(revenue_lines(open_tables(spark, source)))
    )
    date_spine = (
        deltas.select("seller_id")
        .distinct()
        .withColumn("report_date", explode_date_range(from_date, to_date))
    )
    window = Window.partitionBy("seller_id").orderBy(F.unix_date("report_date"))
    return (
        date_spine.join(deltas, ["seller_id", "report_date"], "full")
        .select(
            "seller_id",
            "report_date",
            money_or_zero("amount").alias("revenue"),
            money_or_zero(
                F.sum("amount").over(window.rangeBetween(1 - REVENUE_WINDOW_DAYS, 0))
            ).alias("revenue_7d"),
            F.zeroifnull(F.sum("step").over(window)).alias("customers_28d"),
        )
        .where(F.col("report_date").between(from_date, to_date))
    )


def seller_cancel_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the gap between each seller's gross sales and revenue into unpaid, cancelled and returned orders."""

    def sum_value_if(condition: Column) -> Column:
        return money_or_zero(sum_cents_as_money(F.when(condition, F.col("cents"))))

    def has_status(status: str) -> Column:
        return F.col("status") == status

    lines = get_sales_lines_by_order(open_tables(spark, source))
    return (
        aggregate_lines(lines, *ORDER_KEY, "status", "seller_id")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("order_count"),
            sum_cents_as_money().alias("gross_value"),
            sum_value_if(has_revenue_status()).alias("revenue"),
            sum_value_if(has_status("PLACED")).alias("placed_value"),
            sum_value_if(has_status("CANCELLED")).alias("cancelled_value"),
            sum_value_if(has_status("RETURNED")).alias("returned_value"),
            percent_of(F.count_if(has_status("CANCELLED")), F.count("*")).alias(
                "cancelled_pct"
            ),
            percent_of(F.count_if(has_status("RETURNED")), F.count("*")).alias(
                "returned_pct"
            ),
        )
    )
