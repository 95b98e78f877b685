"""Product recommendations based on customer purchase history and product popularity.

The model treats a purchase as two choices: a category, by the customer's preference, and then a product, by its
popularity within the category. Preferences use the market distribution as a prior and move toward the customer's
own history as it grows. The score is the probability that the customer's next purchase is this product.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.model.business import HOLDOUT_START
from orderloom.operators.frames import union_all
from orderloom.operators.ordered import OrderedRows, add_row_numbers
from orderloom.operators.sales_lines import revenue_lines
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, open_tables

# Weight of the market prior, as an equivalent number of the customer's own purchases.
MARKET_WEIGHT = 8
TOP_PLACES = 100
RANKS_PER_BLOCK = 10_000


def _join_top_ranked_products(
    df: DataFrame,
    rankings: DataFrame,
    top_rankings: DataFrame,
    keys: list[str],
    depth: Column,
) -> DataFrame:
    """Join each row to the products ranked 1 to ``depth`` for its ``keys``.

    Most rows only need ``top_rankings``, which is small enough to broadcast. Deeper ranks are split into blocks
    and repartitioned across tasks. Every rank has a match; left joins are used so that the exploded side, whose
    size Spark underestimates, can never be broadcast.
    """
    shallow = df.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.least(depth, F.lit(TOP_PLACES))))
    )
    block_starts = F.explode(
        F.sequence(F.lit(TOP_PLACES + 1), depth, F.lit(RANKS_PER_BLOCK))
    )
    blocks = df.where(depth > TOP_PLACES).withColumn("first", block_starts)
    ranks = F.explode(
        F.sequence("first", F.least(depth, F.col("first") + (RANKS_PER_BLOCK - 1)))
    )
    deep = (
        blocks.repartition("customer_id", "first")
        .withColumn("place", ranks)
        .drop("first")
    )
    return union_all(
        [
            shallow.join(top_rankings, [*keys, "place"], "left"),
            deep.join(rankings, [*keys, "place"], "left"),
        ]
    )


def _rank_products_by_buyers(purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count, both within their category and overall."""
    products = purchases.groupBy("category_id", "product_id").agg(
        F.count("*").alias("buyers")
    )
    sort_columns = ["negated", "product_id"]
    overall = add_row_numbers(
        products.withColumn("negated", -F.col("buyers")), sort_columns, "market_place"
    ).rows
    rankings = OrderedRows.sort(
        overall, sort_columns, ["category_id"]
    ).with_running_sum("category_place", F.lit(1))
    return rankings.rows.drop("negated")


def _candidates(purchases: DataFrame, count: int) -> DataFrame:
    """Return scored candidates guaranteed to include each customer's top ``count`` unpurchased products.

    Within a category, and across all categories that a customer never bought from, scores follow the popularity
    ranking. Reading ``count`` ranks beyond the customer's purchase count is therefore always enough, and the
    number of candidates scales with purchases rather than with customers times products.

    Each such list contains ``count`` unpurchased products that score at least as high as its last entry. The best
    last-entry score is thus a per-customer lower bound, and candidates below it are pruned before the shuffle.
    """
    rankings = materialize(_rank_products_by_buyers(purchases))
    preferences = materialize(
        purchases.groupBy("customer_id", "category_id").agg(
            F.count("*").alias("in_category")
        )
    )
    categories = materialize(
        rankings.groupBy("category_id").agg(
            F.sum("buyers").alias("category_buyers"), F.count("*").alias("on_offer")
        )
    )
    product_count, purchase_count = rankings.agg(F.count("*"), F.sum("buyers")).first()
    category_rankings, market_rankings = (
        rankings.withColumnRenamed(name, "place")
        for name in ("category_place", "market_place")
    )
    category_top = materialize(category_rankings.where(F.col("place") <= TOP_PLACES))
    market_top = F.broadcast(market_rankings.where(F.col("place") <= TOP_PLACES))

    customer_affinity = F.zeroifnull(F.col("in_category") / F.col("category_buyers"))
    market_affinity = MARKET_WEIGHT / (purchase_count or 1)
    total_weight = F.col("bought") + MARKET_WEIGHT
    cutoff_ranks = preferences.withColumn(
        "place", F.when(F.col("customer_id").isNotNull(), F.col("in_category") + count)
    )
    customers = materialize(
        cutoff_ranks.join(categories, "category_id", "left")
        .join(category_top, ["category_id", "place"], "left")
        .groupBy("customer_id")
        .agg(
            F.sum("in_category").alias("bought"),
            F.max(F.col("buyers") * (customer_affinity + market_affinity)).alias("bar"),
        )
    )

    def score_and_prune(top_products: DataFrame, affinity: Column | float) -> DataFrame:
        scored = top_products.withColumn(
            "score", F.col("buyers") * affinity / total_weight
        )
        # A null-rejecting predicate would let Spark rewrite the outer joins with the rankings as inner joins.
        return scored.where(
            F.ifnull(F.col("score") >= F.col("bar") / total_weight, F.lit(True))
        )

    category_candidates = _join_top_ranked_products(
        preferences.join(categories, "category_id").join(customers, "customer_id"),
        category_rankings,
        category_top,
        ["category_id"],
        depth=F.least(F.col("in_category") + count, "on_offer"),
    )
    popular = _join_top_ranked_products(
        customers,
        market_rankings,
        market_top,
        [],
        F.least(F.col("bought") + count, F.lit(product_count)),
    )
    new_category_candidates = score_and_prune(popular, market_affinity).join(
        preferences, ["customer_id", "category_id"], "left_anti"
    )
    candidates = union_all(
        [
            score_and_prune(category_candidates, customer_affinity + market_affinity),
            new_category_candidates,
        ]
    )
    return candidates.select("customer_id", "product_id", "score")


def recommend_products(
    spark: SparkSession, source: Source, *, count: int = 10, as_of: date = HOLDOUT_START
) -> DataFrame:
    """Return the top ``count`` unpurchased products for each customer with a purchase before ``as_of``."""
    lines = revenue_lines(open_tables(spark, source), end=as_of)
    purchases = materialize(
        lines.select("customer_id", "category_id", "product_id").distinct()
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        _candidates(purchases, count)
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("item_rank"),
            "product_id",
            "score",
        )
        .where(F.col("item_rank") <= count)
    )
