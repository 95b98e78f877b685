"""Order lines joined to their products and orders, the basis of most reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import sum_cents_as_money, to_cents
from orderloom.model.business import REVENUE_STATUSES
from orderloom.operators.frames import filter_by_values
from orderloom.operators.partitions import filter_by_date_range
from orderloom.operators.tasks import has_skewed_key, compute_task_count
from orderloom.sources.tables import Tables

# Lines join to orders on both id and date, so a line with a mismatched date matches no order.
ORDER_KEY = ["order_id", "order_date"]


def has_revenue_status() -> Column:
    return F.col("status").isin(*REVENUE_STATUSES)


def get_order_lines(
    tables: Tables, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the order lines in ``[start, end)``, with their subtotal in ``cents``."""
    lines = filter_by_date_range(tables["order_item"], start, end)
    return lines.select(
        *ORDER_KEY, "product_id", "quantity", to_cents("subtotal").alias("cents")
    )


def _join_products(df: DataFrame, tables: Tables) -> DataFrame:
    """Join the product table without a broadcast hint, since it can be large.

    Spark broadcasts it when it is below the size threshold, and otherwise splits partitions skewed by hot products.
    """
    return df.join(
        tables["product"].select("product_id", "seller_id", "brand_id", "category_id"),
        "product_id",
    )


def _join_orders(
    df: DataFrame, tables: Tables, start: date | None, end: date | None
) -> DataFrame:
    return df.join(
        filter_by_date_range(tables["shop_order"], start, end).select(
            *ORDER_KEY, "customer_id", "status"
        ),
        ORDER_KEY,
    )


def get_sales_lines(
    tables: Tables, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the lines in the date range that have a matching product and order, regardless of order status.

    Orders are joined last so that a downstream per-order aggregation can reuse the shuffle.
    """
    return _join_orders(
        _join_products(get_order_lines(tables, start, end), tables), tables, start, end
    )


def revenue_lines(
    tables: Tables, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the sales lines of paid, shipped and delivered orders."""
    return get_sales_lines(tables, start, end).where(has_revenue_status())


def get_sales_lines_by_order(
    tables: Tables, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return sales lines repartitioned by order into bounded-size partitions, for per-order aggregations.

    The order join and any downstream grouping or window on ``ORDER_KEY`` all reuse this shuffle. An order too
    large for one task must be split instead, so in that case partitioning is left to adaptive execution.
    """
    lines = get_order_lines(tables, start, end)
    if has_skewed_key(lines, "order_id"):
        return get_sales_lines(tables, start, end)
    return _join_orders(
        _join_products(lines, tables).repartition(
            compute_task_count(lines), *ORDER_KEY
        ),
        tables,
        start,
        end,
    )


def get_revenue_lines_by_order(
    tables: Tables, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the revenue lines, partitioned as in ``get_sales_lines_by_order``."""
    return get_sales_lines_by_order(tables, start, end).where(has_revenue_status())


def aggregate_revenue_per_order(
    tables: Tables,
    start: date | None = None,
    end: date | None = None,
    customer_id: int | None = None,
    **product_filters: int | None,
) -> DataFrame:
    """Sum each order's revenue lines that match ``product_filters``, aggregating before the order join's shuffle.

    A single customer has few orders, so with ``customer_id`` the join runs first and only their lines are summed.
    """
    lines = get_order_lines(tables, start, end)
    if customer_id is None:
        order_totals = aggregate_lines(
            filter_by_values(_join_products(lines, tables), **product_filters),
            *ORDER_KEY,
        )
        return _join_orders(order_totals, tables, start, end).where(
            has_revenue_status()
        )
    customer_lines = filter_by_values(
        _join_orders(lines, tables, start, end), customer_id=customer_id
    ).where(has_revenue_status())
    return aggregate_lines(
        filter_by_values(_join_products(customer_lines, tables), **product_filters),
        *ORDER_KEY,
        "customer_id",
        "status",
    )


def aggregate_lines(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``quantity`` and ``cents`` by ``keys``, preserving the column names."""
    return lines.groupBy(*keys).agg(
        F.sum("quantity").alias("quantity"), F.sum("cents").alias("cents")
    )


def sales_metrics() -> list[Column]:
    """Return the ``order_count``, ``units_sold`` and ``revenue`` aggregates for groups with one row per order.

    Counting rows after ``aggregate_lines`` is exact, and cheaper than a distinct count.
    """
    return [
        F.count("*").alias("order_count"),
        F.sum("quantity").alias("units_sold"),
        sum_cents_as_money().alias("revenue"),
    ]
