"""Market basket analysis. A basket is the set of distinct products in one order's revenue lines."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.components import connected_components
from orderloom.operators.itemsets import find_frequent_itemsets
from orderloom.operators.network import Network
from orderloom.operators.overlap import (
    OverlapThreshold,
    normalize_pair_order,
    find_overlapping_pairs,
)
from orderloom.operators.sales_lines import revenue_lines
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Tables, open_tables


def get_distinct_products_by(tables: Tables, group_column: str) -> DataFrame:
    """Return the distinct (product, ``group_column``) pairs in the revenue lines as ``item`` and ``group``."""
    return materialize(
        revenue_lines(tables)
        .select("product_id", group_column)
        .distinct()
        .toDF("item", "group")
    )


def products_bought_together(
    spark: SparkSession, source: Source, *, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` baskets, with confidence and lift."""
    baskets = get_distinct_products_by(open_tables(spark, source), "order_id")
    basket_count = baskets.agg(F.count_distinct("group").cast("double")).scalar()
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        normalize_pair_order(
            find_overlapping_pairs(baskets, OverlapThreshold(min_shared=min_orders))
        )
        .select("item_a", "item_b", "shared", "groups_a", "groups_b")
        .toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumn("confidence", F.col("pair_orders") / F.col("orders_a"))
        .withColumn("lift", F.col("pair_orders") * basket_count / lift_denominator)
    )


def product_families(
    spark: SparkSession, source: Source, *, min_orders: int = 3, min_percent: int = 10
) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_orders`` baskets and the Jaccard similarity
    of their basket sets is at least ``min_percent`` percent. An isolated product forms its own family.
    """
    tables = open_tables(spark, source)
    edges = find_overlapping_pairs(
        get_distinct_products_by(tables, "order_id"),
        OverlapThreshold(min_orders, Fraction(min_percent, 100)),
    )
    families = connected_components(
        tables["product"].select("product_id"), edges.select("item_a", "item_b")
    )
    return families.toDF("product_id", "family_id", "family_size")


def product_centrality(
    spark: SparkSession, source: Source, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the co-purchase graph to find the most central products."""
    graph = Network.of(get_distinct_products_by(open_tables(spark, source), "order_id"))
    scores = graph.neighbour_counts().join(graph.page_rank(iterations, damping), "item")
    return scores.withColumnRenamed("item", "product_id")


def similar_products_by_buyers(
    spark: SparkSession, source: Source, *, min_buyers: int = 5, min_percent: int = 20
) -> DataFrame:
    """Find all product pairs whose buyer sets have a Jaccard similarity of at least ``min_percent`` percent.

    Each product must have at least ``min_buyers`` buyers. The purchases may be in separate orders.
    """
    buyers = get_distinct_products_by(open_tables(spark, source), "customer_id")
    pairs = find_overlapping_pairs(
        buyers,
        OverlapThreshold(min_jaccard=Fraction(min_percent, 100), min_groups=min_buyers),
    )
    similarity = F.col("shared") / (
        F.col("groups_a") + F.col("groups_b") - F.col("shared")
    )
    return (
        normalize_pair_order(pairs)
        .select("item_a", "item_b", "shared", similarity)
        .toDF("product_a", "product_b", "common_buyers", "similarity")
    )


def frequent_product_sets(
    spark: SparkSession, source: Source, *, min_orders: int = 20
) -> DataFrame:
    """Find bundle candidates: all itemsets of two or more products that occur in at least ``min_orders`` baskets."""
    return find_frequent_itemsets(
        get_distinct_products_by(open_tables(spark, source), "order_id"), min_orders
    ).select(
        F.sort_array("items").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("count").alias("order_count"),
    )
