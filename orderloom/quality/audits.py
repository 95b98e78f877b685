"""Audits for data quality issues that declared constraints cannot detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import seconds
from orderloom.functions.fingerprints import FINGERPRINT_COLUMNS, build_fingerprint_aggs
from orderloom.model.tables import PRODUCT
from orderloom.operators.conform import conform_payloads
from orderloom.operators.frames import union_all
from orderloom.operators.messages import filter_by_target_table
from orderloom.operators.ordered import OrderedRows
from orderloom.sources.tables import Source, open_tables


def double_submitted_orders(
    spark: SparkSession, source: Source, *, within_seconds: int = 60
) -> DataFrame:
    """Return orders that duplicate the same customer's basket from at most ``within_seconds`` earlier.

    Each row includes the previous order's id. Duplicates have their own ids, so the primary key does not catch them.
    """
    tables = open_tables(spark, source)
    output_cols = ["order_id", "customer_id", "order_date", "total_amount"]
    units = (
        tables["order_item"]
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    basket_fingerprints = units.groupBy("order_id").agg(
        *build_fingerprint_aggs("product_id", "units")
    )
    orders = (
        tables["shop_order"].select(output_cols).join(basket_fingerprints, "order_id")
    )
    sorted_orders = OrderedRows.sort(
        orders, ["order_date", "order_id"], ["customer_id", *FINGERPRINT_COLUMNS]
    )
    return (
        sorted_orders.with_previous("before", F.struct("order_id", "order_date"))
        .rows.where(
            F.col("order_date") - F.col("before.order_date") <= seconds(within_seconds)
        )
        .select(*output_cols, F.col("before.order_id").alias("previous_order_id"))
    )


def _get_price_updates(dimension_feed: DataFrame) -> DataFrame:
    """Return product messages with a parseable, positive price, ignoring other payload fields."""
    messages = filter_by_target_table(dimension_feed, "product").dropna(
        subset="product_id"
    )
    price_updates = conform_payloads(messages, [PRODUCT.field("price")]).where(
        F.col("price") > 0
    )
    return price_updates.select(
        "product_id", "received_at", "feed_id", "price"
    ).distinct()


def line_price_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return incoming lines whose unit price differs from the list price as of the order date.

    The list price comes from the latest price update received by then, falling back to the catalogue price.
    Updates and lines are unioned into one timeline per product to avoid joining each line to all of its
    product's updates.
    """
    tables = open_tables(spark, source)
    output_cols = ["feed_id", "product_id", "order_date", "unit_price"]
    lines = (
        tables["order_item_feed"]
        .select(output_cols)
        .dropna()
        .distinct()
        .withColumn("is_line", F.lit(True))
    )
    price_updates = _get_price_updates(tables["dimension_feed"]).select(
        "feed_id",
        "product_id",
        F.col("received_at").alias("order_date"),
        F.lit(False).alias("is_line"),
        F.struct("feed_id", "price").alias("notice"),
    )
    timeline = OrderedRows.sort(
        union_all([lines, price_updates]),
        ["order_date", "is_line", "feed_id"],
        ["product_id"],
    )
    return (
        timeline.with_previous("in_force", F.col("notice"))
        .rows.where("is_line")
        .join(tables["product"].select("product_id", "price"), "product_id", "left")
        .select(
            *output_cols,
            F.coalesce("in_force.price", "price").alias("list_price"),
            F.col("in_force.feed_id").alias("notice_feed_id"),
        )
        .where(F.col("unit_price") != F.col("list_price"))
    )
