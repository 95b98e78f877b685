"""The five parameterised reports.

``from_date`` and ``to_date`` are both inclusive; a missing date or a reversed range returns no rows. An id
of ``None`` disables that filter, and the remaining filters are combined with AND. Days, months and
statuses with no sales are omitted.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import day_of, month_of
from orderloom.functions.money import sum_cents_as_money, sum_money, percent_of, ratio
from orderloom.model.business import (
    FOCUS_LAST_DAY,
    FOCUS_START,
    SEASON_LAST_DAY,
    SEASON_START,
)
from orderloom.operators.frames import filter_by_values
from orderloom.operators.partitions import filter_by_date_range, to_half_open_range
from orderloom.operators.sales_lines import (
    ORDER_KEY,
    revenue_lines,
    get_revenue_lines_by_order,
    aggregate_revenue_per_order,
    sales_metrics,
    aggregate_lines,
)
from orderloom.sources.tables import Source, open_tables


def aggregate_revenue_by_month(orders: DataFrame) -> DataFrame:
    """Aggregate the output of ``aggregate_revenue_per_order`` into the monthly report's metrics."""
    return orders.groupBy(month_of("order_date").alias("month_start")).agg(
        *sales_metrics()
    )


def with_order_percentage(status_totals: DataFrame) -> DataFrame:
    """Add each status's ``percentage`` of all orders. The unpartitioned window holds only one row per status."""
    total_orders = F.sum("order_count").over(Window.partitionBy())
    return status_totals.withColumn(
        "percentage", percent_of("order_count", total_orders)
    )


def monthly_revenue_report(
    spark: SparkSession,
    source: Source,
    *,
    from_date: date | None = SEASON_START,
    to_date: date | None = SEASON_LAST_DAY,
    seller_id: int | None = None,
    brand_id: int | None = None,
    category_id: int | None = None,
    customer_id: int | None = None,
) -> DataFrame:
    """Return order count, units sold and revenue per month.

    Only lines that match the filters are counted, not other lines in the same orders. The category filter
    does not include subcategories.
    """
    tables = open_tables(spark, source)
    period = to_half_open_range(from_date, to_date)
    product_filters = {
        "seller_id": seller_id,
        "brand_id": brand_id,
        "category_id": category_id,
    }
    return aggregate_revenue_by_month(
        aggregate_revenue_per_order(tables, *period, customer_id, **product_filters)
    ).orderBy("month_start")


def daily_revenue_report(
    spark: SparkSession,
    source: Source,
    *,
    from_date: date | None = FOCUS_START,
    to_date: date | None = FOCUS_LAST_DAY,
    seller_id: int | None = None,
    brand_id: int | None = None,
    category_id: int | None = None,
) -> DataFrame:
    """Return order count, units sold and revenue per day. A month's daily rows sum to its monthly report row."""
    tables = open_tables(spark, source)
    period = to_half_open_range(from_date, to_date)
    orders = aggregate_revenue_per_order(
        tables, *period, seller_id=seller_id, brand_id=brand_id, category_id=category_id
    )
    return (
        orders.groupBy(day_of("order_date").alias("report_date"))
        .agg(*sales_metrics())
        .orderBy("report_date")
    )


def seller_performance_report(
    spark: SparkSession,
    source: Source,
    *,
    from_date: date | None = SEASON_START,
    to_date: date | None = SEASON_LAST_DAY,
    seller_id: int | None = None,
) -> DataFrame:
    """Return each seller's order, customer and product counts, units sold, revenue and average revenue per order.

    ``distinct_products_sold`` measures breadth of demand, so it counts every product ordered in the
    period, regardless of payment status. All other metrics come from revenue lines.
    """
    tables = open_tables(spark, source)
    period = to_half_open_range(from_date, to_date)
    lines = filter_by_values(
        get_revenue_lines_by_order(tables, *period), seller_id=seller_id
    )
    seller_metrics = (
        aggregate_lines(lines, *ORDER_KEY, "customer_id", "seller_id")
        .groupBy("seller_id")
        .agg(*sales_metrics(), F.count_distinct("customer_id").alias("customer_count"))
    )
    ordered_products = (
        filter_by_date_range(tables["order_item"], *period)
        .select("product_id")
        .distinct()
    )
    product_counts = (
        filter_by_values(tables["product"], seller_id=seller_id)
        .join(ordered_products, "product_id")
        .groupBy("seller_id")
        .agg(F.count("*").alias("distinct_products_sold"))
    )
    return (
        seller_metrics.join(product_counts, "seller_id")
        .select(
            "seller_id",
            "order_count",
            "customer_count",
            "distinct_products_sold",
            "units_sold",
            "revenue",
        )
        .withColumn("average_revenue_per_order", ratio("revenue", "order_count"))
        .orderBy(F.desc("revenue"), "seller_id")
    )


def top_products_per_brand(
    spark: SparkSession,
    source: Source,
    *,
    from_date: date | None = SEASON_START,
    to_date: date | None = SEASON_LAST_DAY,
    brand_id: int | None = None,
    top_n: int | None = 10,
) -> DataFrame:
    """Return each brand's top products, ranked by units sold and then revenue.

    Products tied on both share a rank, so a brand can have more than ``top_n`` rows. Rank 1 is always
    included. Spark applies the rank limit before the shuffle, so a large brand does not become a bottleneck.
    """
    lines = revenue_lines(
        open_tables(spark, source), *to_half_open_range(from_date, to_date)
    )
    rank_window = Window.partitionBy("brand_id").orderBy(
        F.desc("quantity_sold"), F.desc("revenue")
    )
    return (
        filter_by_values(lines, brand_id=brand_id)
        .groupBy("brand_id", "product_id")
        .agg(
            F.sum("quantity").alias("quantity_sold"),
            sum_cents_as_money().alias("revenue"),
        )
        .withColumn("rank_in_brand", F.dense_rank().over(rank_window))
        .where(F.col("rank_in_brand") <= max(top_n or 1, 1))
        .withColumn("rank_in_brand", F.col("rank_in_brand").cast("long"))
        .orderBy("brand_id", "rank_in_brand", "product_id")
    )


def order_status_summary(
    spark: SparkSession,
    source: Source,
    *,
    from_date: date | None = SEASON_START,
    to_date: date | None = SEASON_LAST_DAY,
    customer_id: int | None = None,
) -> DataFrame:
    """Return order count, total amount and percentage per status. The percentage is by order count, not amount."""
    orders = filter_by_date_range(
        open_tables(spark, source)["shop_order"],
        *to_half_open_range(from_date, to_date),
    )
    status_totals = (
        filter_by_values(orders, customer_id=customer_id)
        .groupBy("status")
        .agg(
            F.count("*").alias("order_count"),
            sum_money("total_amount").alias("total_amount"),
        )
    )
    return with_order_percentage(status_totals).orderBy(F.desc("order_count"), "status")
