"""Build a small, self-contained sample of real data for trial runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_of
from orderloom.functions.draws import SeededRandom
from orderloom.model.tables import CUSTOMER, LINE, ORDER, PRODUCT
from orderloom.operators.resets import drop_tables_before_copy
from orderloom.reports.sales import ORDER_LISTING_COLUMNS
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Target, open_tables, open_target
from orderloom.synthetic.settings import SEED

# Number of leading bits of the random sort key used to split each stratum into uniform buckets.
SAMPLE_BUCKET_BITS = 16


def sample_orders_stratified(orders: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample the fraction ``share`` of each (month, status) stratum, rounded, with a minimum of one order.

    Each order gets a random sort key and the lowest keys are selected. To avoid sorting a whole stratum,
    per-bucket counts identify the buckets that contain selected orders, and only those are ranked, each
    in its own window partition.
    """
    strata_cols = ["_month", "status"]
    sort_key = SeededRandom(seed, "trial", "order_id").bits("ticket")
    bucketed_orders = orders.withColumns(
        {
            "_month": month_of("order_date"),
            "_ticket": sort_key,
            "_lot": F.shiftright(sort_key, 64 - SAMPLE_BUCKET_BITS),
        }
    )
    stratum_window = Window.partitionBy(strata_cols)
    sample_size = F.greatest(
        F.round(F.sum("count").over(stratum_window) * share), F.lit(1)
    )
    preceding_count = F.sum("count").over(stratum_window.orderBy("_lot")) - F.col(
        "count"
    )
    selected_buckets = materialize(
        bucketed_orders.groupBy(*strata_cols, "_lot")
        .count()
        .select(
            *strata_cols, "_lot", (sample_size - preceding_count).alias("_places_left")
        )
        .where(F.col("_places_left") > 0)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*strata_cols, "_lot").orderBy("_ticket", "order_id")
    )
    return (
        bucketed_orders.join(selected_buckets, [*strata_cols, "_lot"])
        .withColumn("_place", rank_in_bucket)
        .where(F.col("_place") <= F.col("_places_left"))
        .select(orders.columns)
    )


def _filter_referenced_parents(
    parents: DataFrame, children: DataFrame, join_key: str
) -> DataFrame:
    return parents.join(children.select(join_key).distinct(), join_key, "left_semi")


def sample_trial_dataset(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    share: float = 0.02,
    seed: int = SEED
) -> DataFrame:
    """Write a stratified sample of orders with all their lines, customers and products.

    Returns the sampled orders with their line counts.
    """
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    with warehouse.change() as txn:
        drop_tables_before_copy(txn, tables, [ORDER, LINE, CUSTOMER, PRODUCT])
        orders = txn.replace(
            ORDER.name,
            sample_orders_stratified(
                tables[ORDER.name].select(ORDER.columns), share, seed
            ),
        )
        sampled_lines = tables[LINE.name].join(orders, "order_id", "left_semi")
        lines = txn.replace(LINE.name, sampled_lines.select(LINE.columns))
        txn.replace(
            CUSTOMER.name,
            _filter_referenced_parents(tables[CUSTOMER.name], orders, "customer_id"),
        )
        txn.replace(
            PRODUCT.name,
            _filter_referenced_parents(tables[PRODUCT.name], lines, "product_id"),
        )
    line_counts = lines.groupBy("order_id").agg(F.count("*").alias("line_count"))
    return (
        orders.select(ORDER_LISTING_COLUMNS)
        .join(line_counts, "order_id", "left")
        .fillna({"line_count": 0})
    )
