"""The eight standard sales queries. Each supports unpartitioned and month-partitioned fact tables.

Only ``revenue_per_month`` filters on status: the others measure demand, so they also include unpaid,
cancelled and returned orders. The ``end`` of a date range is exclusive.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import month_of
from orderloom.functions.money import sum_cents_as_money, sum_money
from orderloom.model.business import FOCUS_END, FOCUS_START
from orderloom.model.tables import LINE
from orderloom.operators.largest_totals import get_top_n_threshold
from orderloom.operators.partitions import filter_by_date_range
from orderloom.operators.sales_lines import (
    ORDER_KEY,
    has_revenue_status,
    get_order_lines,
    sales_metrics,
    get_sales_lines,
    aggregate_lines,
)
from orderloom.sources.tables import Source, Tables, open_tables

ORDER_LISTING_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "total_amount",
]
LINE_LISTING_COLUMNS = [
    "order_item_id",
    "order_id",
    "order_date",
    "quantity",
    "unit_price",
    "subtotal",
]


def _matches_id_or_min(
    column: str, requested_id: int | None, tables: Tables, dimension: str
) -> Column:
    """Build a predicate matching ``requested_id``, or the dimension's minimum id if none is given."""
    if requested_id is not None:
        return F.col(column) == requested_id
    return (
        F.col(column)
        == tables[dimension]
        .select(column)
        .orderBy(F.asc_nulls_last(column))
        .limit(1)
        .scalar()
    )


def revenue_per_month(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the totals of paid, shipped and delivered orders by month."""
    orders = open_tables(spark, source)["shop_order"]
    return (
        orders.where(has_revenue_status())
        .groupBy(month_of("order_date").alias("month"))
        .agg(sum_money("total_amount").alias("total_revenue"))
        .orderBy("month")
    )


def orders_by_seller_and_date(
    spark: SparkSession,
    source: Source,
    *,
    start: date = FOCUS_START,
    end: date = FOCUS_END,
    seller_id: int | None = None,
) -> DataFrame:
    """Return orders in a date range that contain any of a seller's products (default: the lowest seller id).

    The total covers the whole order, including other sellers' lines.
    """
    tables = open_tables(spark, source)
    seller_products = tables["product"].where(
        _matches_id_or_min("seller_id", seller_id, tables, "seller")
    )
    lines = filter_by_date_range(tables["order_item"], start, end).join(
        seller_products, "product_id", "left_semi"
    )
    return (
        filter_by_date_range(tables["shop_order"], start, end)
        .join(lines.select(ORDER_KEY).distinct(), ORDER_KEY, "left_semi")
        .select(ORDER_LISTING_COLUMNS)
        .orderBy("order_date", "order_id")
    )


def items_by_product(
    spark: SparkSession,
    source: Source,
    *,
    product_id: int | None = None,
    start: date | None = None,
    end: date | None = None,
    all_columns: bool = False,
) -> DataFrame:
    """Return a product's order lines (default: the lowest product id), optionally within a date range."""
    tables = open_tables(spark, source)
    lines = filter_by_date_range(tables["order_item"], start, end).where(
        _matches_id_or_min("product_id", product_id, tables, "product")
    )
    return lines.select(LINE.columns if all_columns else LINE_LISTING_COLUMNS)


def highest_value_order(
    spark: SparkSession, source: Source, *, count: int = 1
) -> DataFrame:
    """Return the top ``count`` orders by total amount, breaking ties by lowest id.

    A tuned warehouse provides a lower bound for the top totals, so row groups entirely below it are skipped.
    """
    tables = open_tables(spark, source)
    orders = tables["shop_order"]
    threshold = get_top_n_threshold(tables, count)
    candidates = (
        orders
        if threshold is None
        else orders.where(F.col("total_amount") >= threshold)
    )
    return (
        candidates.select(ORDER_LISTING_COLUMNS)
        .orderBy(F.desc("total_amount"), "order_id")
        .limit(count)
    )


def top_products_by_quantity(
    spark: SparkSession, source: Source, *, count: int = 20
) -> DataFrame:
    """Return the top ``count`` products by units ordered, breaking ties by lowest id."""
    lines = open_tables(spark, source)["order_item"]
    return (
        lines.groupBy("product_id")
        .agg(F.sum("quantity").alias("quantity_sold"))
        .orderBy(F.desc("quantity_sold"), "product_id")
        .limit(count)
    )


def seller_sales_in_period(
    spark: SparkSession,
    source: Source,
    *,
    start: date = FOCUS_START,
    end: date = FOCUS_END,
) -> DataFrame:
    """Aggregate orders, units and sales value by seller for a date range. An order counts once per seller."""
    lines = get_sales_lines(open_tables(spark, source), start, end)
    return (
        aggregate_lines(lines, *ORDER_KEY, "seller_id")
        .groupBy("seller_id")
        .agg(*sales_metrics())
        .orderBy(F.desc("revenue"), "seller_id")
    )


def product_monthly_revenue(
    spark: SparkSession,
    source: Source,
    *,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Aggregate sales value by month and product, sorted highest first within each month."""
    lines = filter_by_date_range(open_tables(spark, source)["order_item"], start, end)
    return (
        lines.groupBy(month_of("order_date").alias("month"), "product_id")
        .agg(sum_money("subtotal").alias("revenue"))
        .orderBy("month", F.desc("revenue"), "product_id")
    )


def products_sold_per_seller(spark: SparkSession, source: Source) -> DataFrame:
    """Return each seller's all-time count of distinct products sold, units and sales value.

    Lines are pre-aggregated to one row per product, so hot product keys cannot skew the join.
    """
    tables = open_tables(spark, source)
    return (
        aggregate_lines(get_order_lines(tables), "product_id")
        .join(tables["product"], "product_id")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("distinct_products_sold"),
            F.sum("quantity").alias("units_sold"),
            sum_cents_as_money().alias("revenue"),
        )
        .orderBy(F.desc("revenue"), "seller_id")
    )
