"""A denormalised order line table that analysts can query without joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import month_of
from orderloom.operators.partitions import ORDER_MONTH, rebalance_for_write
from orderloom.operators.sales_lines import ORDER_KEY, has_revenue_status
from orderloom.sources.tables import Source, Tables, Target, open_tables, open_target

MART_TABLE = "order_line_mart"
LINE_COLUMNS = [
    "order_item_id",
    "order_id",
    "product_id",
    "order_date",
    "quantity",
    "subtotal",
]
ORDER_COLUMNS = ["status", "customer_id", "customer_country"]
PRODUCT_COLUMNS = [
    "product_name",
    "brand_name",
    "seller_name",
    "category_name",
    "root_category_name",
]


def _enrich_products(tables: Tables) -> DataFrame:
    parents = (
        tables["category"]
        .select("category_id", "category_name")
        .toDF("parent_category_id", "parent_name")
    )
    root_name = F.when(
        F.col("parent_category_id").isNull(), F.col("category_name")
    ).otherwise(F.col("parent_name"))
    categories = (
        tables["category"]
        .join(parents, "parent_category_id", "left")
        .select("category_id", "category_name", root_name.alias("root_category_name"))
    )
    return (
        tables["product"]
        .join(tables["brand"], "brand_id", "left")
        .join(tables["seller"], "seller_id", "left")
        .join(categories, "category_id", "left")
        .select("product_id", *PRODUCT_COLUMNS)
    )


def _enrich_orders(tables: Tables) -> DataFrame:
    countries = tables["shop_customer"].select(
        "customer_id", F.col("country").alias("customer_country")
    )
    return (
        tables["shop_order"]
        .join(countries, "customer_id", "left")
        .select(*ORDER_KEY, *ORDER_COLUMNS)
    )


def order_line_mart(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish every line with its order, customer, product, brand, seller and category, partitioned by month.

    Unmatched lines are kept, with nulls for the missing attributes. Dimensions are joined to products and
    orders first, so the lines themselves go through only two joins.
    """
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    enriched_lines = (
        tables["order_item"]
        .join(_enrich_orders(tables), ORDER_KEY, "left")
        .join(_enrich_products(tables), "product_id", "left")
        .select(
            *LINE_COLUMNS,
            *ORDER_COLUMNS,
            *PRODUCT_COLUMNS,
            F.coalesce(has_revenue_status(), F.lit(False)).alias("is_revenue"),
            month_of("order_date").alias(ORDER_MONTH),
        )
    )
    with warehouse.change() as txn:
        txn.replace(
            MART_TABLE, rebalance_for_write(enriched_lines, ORDER_MONTH), ORDER_MONTH
        )
    return warehouse[MART_TABLE].drop(ORDER_MONTH)
