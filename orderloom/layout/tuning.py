"""Cluster fact tables within monthly partitions, so that lookups use both partition pruning and data skipping."""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import money_or_zero
from orderloom.layout.clustering import ROWS_PER_FILE, SortKey, cluster_rows
from orderloom.layout.monthly import ensure_partitioned
from orderloom.model.business import FOCUS_END, FOCUS_START
from orderloom.model.companions import STATISTICS
from orderloom.model.declarations import Table
from orderloom.model.tables import FACTS, LINE, ORDER, PRODUCT
from orderloom.operators.frames import (
    cross_join_summaries,
    collect_scalar,
    union_all,
    union_with_label,
)
from orderloom.operators.largest_totals import (
    record_largest_totals,
    get_top_n_threshold,
)
from orderloom.operators.partitions import ORDER_MONTH, prune_partitions
from orderloom.quality.statistics import sketch_columns
from orderloom.reports import sales
from orderloom.session import run_concurrently
from orderloom.sources.tables import Source, Tables, Target, open_for_merge
from orderloom.sources.warehouse import Draft

CLUSTER_KEYS = {
    LINE.name: SortKey("product_id"),
    ORDER.name: SortKey("total_amount", descending=True),
}
# Split a table into this many files so that a lookup scans a small fraction of it, unless the files would be tiny.
TARGET_FILE_COUNT = 48
MIN_ROWS_PER_FILE = 8_000


def _cluster_within_months(txn: Draft, fact: Table) -> None:
    df = txn[fact.name]
    row_count = df.count()
    file_count = max(
        1,
        ceil(row_count / ROWS_PER_FILE),
        min(TARGET_FILE_COUNT, row_count // MIN_ROWS_PER_FILE),
    )
    clustered_df = cluster_rows(
        df, [SortKey(ORDER_MONTH), CLUSTER_KEYS[fact.name]], fact.id_column, file_count
    )
    txn.replace_partitions(fact.name, txn.partition_folders(fact.name), clustered_df)


def tune_facts(txn: Draft, tables: Tables) -> None:
    """Cluster the partitioned fact tables, and refresh the statistics for them and for the products in ``tables``."""
    run_concurrently(txn.spark, lambda fact: _cluster_within_months(txn, fact), FACTS)
    record_largest_totals(txn)
    table_dfs = {
        ORDER: txn[ORDER.name],
        LINE: txn[LINE.name],
        PRODUCT: tables[PRODUCT.name],
    }
    column_stats = {
        table.name: sketch_columns(table_dfs[table].select(table.columns))
        for table in table_dfs
    }
    txn.replace(STATISTICS, union_with_label("table_name", column_stats))


def _get_scanned_file_row_counts(
    df: DataFrame, fact: Table, predicate: Column
) -> DataFrame:
    """Return the row count of each file whose cluster key range (``least``, ``greatest``) satisfies ``predicate``."""
    cluster_col = CLUSTER_KEYS[fact.name].column
    by_file = df.withColumn("file", F.input_file_name()).groupBy("file")
    file_stats = by_file.agg(
        F.min(cluster_col).alias("least"),
        F.max(cluster_col).alias("greatest"),
        F.count("*").alias("rows"),
    )
    return file_stats.where(predicate).select("rows")


def _summarize_lookup(
    result_df: DataFrame, amount_col: str, *file_row_counts: DataFrame
) -> DataFrame:
    summary = result_df.agg(
        F.count("*").alias("row_count"),
        money_or_zero(F.sum(amount_col)).alias("amount"),
        F.min("order_id").alias("first_order_id"),
    )
    return cross_join_summaries(
        summary,
        union_all(file_row_counts).agg(F.zeroifnull(F.sum("rows")).alias("rows_read")),
    )


def tune_partitioned_warehouse(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    product_id: int | None = None,
    seller_id: int | None = None,
    start: date = FOCUS_START,
    end: date = FOCUS_END,
) -> DataFrame:
    """Cluster each month's lines by product and its orders by total, store statistics, and run four sample lookups.

    Fact tables missing from the target are migrated from ``source`` first. The product and the seller default
    to those with the lowest ids. ``rows_read`` counts the rows in all files that a lookup cannot prune by
    partition or key range; Parquet skips more data within those files.
    """
    tables, warehouse = open_for_merge(spark, source, target)
    ensure_partitioned(warehouse, tables, FACTS)
    with warehouse.change() as txn:
        tune_facts(txn, tables)

    if product_id is None:
        product_id = collect_scalar(tables[PRODUCT.name], F.min("product_id"))
    orders = warehouse[ORDER.name]
    lines = warehouse[LINE.name]
    date_range = {"start": start, "end": end}
    product_in_range = F.lit(product_id).between(F.col("least"), F.col("greatest"))
    pruned_facts = {
        fact: prune_partitions(warehouse[fact.name], **date_range) for fact in FACTS
    }
    lookups = {
        "items_by_product": _summarize_lookup(
            sales.items_by_product(spark, tables, product_id=product_id),
            "subtotal",
            _get_scanned_file_row_counts(lines, LINE, product_in_range),
        ),
        f"items_by_product_{start:%B}".lower(): _summarize_lookup(
            sales.items_by_product(spark, tables, product_id=product_id, **date_range),
            "subtotal",
            _get_scanned_file_row_counts(pruned_facts[LINE], LINE, product_in_range),
        ),
        "highest_value_order": _summarize_lookup(
            sales.highest_value_order(spark, warehouse),
            "total_amount",
            _get_scanned_file_row_counts(
                orders,
                ORDER,
                F.col("greatest") >= F.lit(get_top_n_threshold(warehouse, 1)),
            ),
        ),
        "orders_by_seller_and_date": _summarize_lookup(
            sales.orders_by_seller_and_date(
                spark, tables, seller_id=seller_id, **date_range
            ),
            "total_amount",
            *[
                _get_scanned_file_row_counts(pruned_facts[fact], fact, F.lit(True))
                for fact in FACTS
            ],
        ),
    }
    return union_with_label("lookup", lookups)
