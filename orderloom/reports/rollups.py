"""Multi-level revenue rollups with exact distinct order counts, which are not additive across levels."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_of
from orderloom.functions.money import sum_cents_as_money, money_or_zero
from orderloom.operators.sales_lines import (
    ORDER_KEY,
    get_revenue_lines_by_order,
    aggregate_lines,
)
from orderloom.sources.tables import Source, open_tables

PRODUCT_DIMENSIONS = ["seller_id", "brand_id", "category_id"]


def _first_of_order_flags() -> dict[tuple[str, ...], Column]:
    """For each grouping set of the product dimensions, flag an order's first row in each group.

    Within an order, rows are unique on all three dimensions. Every smaller grouping set is a prefix
    of one of three sort orders.
    """
    flags = {tuple(PRODUCT_DIMENSIONS): F.lit(True)}
    for sort_columns in pairwise([*PRODUCT_DIMENSIONS, PRODUCT_DIMENSIONS[0]]):
        order_window = Window.partitionBy(ORDER_KEY).orderBy(*sort_columns)
        is_first = flags[()] = F.row_number().over(order_window) == 1
        for depth, dimension in enumerate(sort_columns, 1):
            is_first = flags[sort_columns[:depth]] = is_first | (
                F.lag(dimension).over(order_window) != F.col(dimension)
            )
    return flags


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue for every combination of month, seller, brand and category; null means all values.

    ``cube`` with a distinct count would shuffle every line sixteen times. Instead, each order is flagged once
    per group, which makes order counts additive, so only the finest-grain aggregates are expanded. The windows
    that compute the flags process one row per seller, brand and category, however many lines an order has.
    """
    flags = _first_of_order_flags()
    count_columns = {
        grouping_set: "_".join(["orders", *grouping_set]) for grouping_set in flags
    }
    base_aggregates = (
        aggregate_lines(
            get_revenue_lines_by_order(open_tables(spark, source)),
            *ORDER_KEY,
            *PRODUCT_DIMENSIONS,
        )
        .withColumns(
            {
                count_columns[grouping_set]: flag.cast("int")
                for grouping_set, flag in flags.items()
            }
        )
        .groupBy(month_of("order_date").alias("month"), *PRODUCT_DIMENSIONS)
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("quantity", "cents", *count_columns.values())
            ]
        )
    )
    cube_cells = [
        F.struct(
            *[
                (F.col(name) if name in grouping_set else F.lit(None)).alias(name)
                for name in PRODUCT_DIMENSIONS
            ],
            F.col(count_column).alias("orders"),
        )
        for grouping_set, count_column in count_columns.items()
    ]
    return (
        base_aggregates.select(
            "month", "quantity", "cents", F.inline(F.array(*cube_cells))
        )
        .withColumn("month_start", F.explode(F.array("month", F.lit(None))))
        .groupBy("month_start", *PRODUCT_DIMENSIONS)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("quantity").alias("units_sold"),
            sum_cents_as_money().alias("revenue"),
        )
    )


def category_tree_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's own revenue, plus its revenue and order count including child categories."""
    tables = open_tables(spark, source)
    categories = tables["category"].select(
        "category_id", "category_name", "parent_category_id"
    )
    tree_ids = F.array_distinct(
        F.array_compact(F.array("category_id", "parent_category_id"))
    )
    is_own_category = F.col("category_id") == F.col("tree_id")
    category_metrics = (
        get_revenue_lines_by_order(tables)
        .join(
            categories.select("category_id", F.explode(tree_ids).alias("tree_id")),
            "category_id",
        )
        .groupBy(*ORDER_KEY, "tree_id")
        .agg(
            F.sum(F.when(is_own_category, F.col("cents"))).alias("own"),
            F.sum("cents").alias("tree"),
        )
        .groupBy(F.col("tree_id").alias("category_id"))
        .agg(
            sum_cents_as_money("own").alias("own"),
            sum_cents_as_money("tree").alias("tree"),
            F.count("*").alias("orders"),
        )
    )
    return categories.join(category_metrics, "category_id", "left").select(
        *categories.columns,
        money_or_zero("own").alias("own_revenue"),
        money_or_zero("tree").alias("tree_revenue"),
        F.zeroifnull("orders").alias("tree_order_count"),
    )
