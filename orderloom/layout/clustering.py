"""Clustering for data skipping in place of indexes: a lookup reads only files whose key range covers the value."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.money import sum_money
from orderloom.model.tables import CONTROL_TOTAL_COLUMNS, TABLES
from orderloom.operators.frames import cross_join_summaries, union_with_label
from orderloom.operators.partitions import ORDER_MONTH
from orderloom.operators.resets import drop_tables_before_copy
from orderloom.session import run_concurrently
from orderloom.sources.tables import Source, Target, open_tables, open_target

# A table can have only one sort order, so each is sorted for its most common lookup. Use "total_amount desc"
# instead for largest-order queries, or "brand_id" or "category_id" for the other product filters.
LOOKUP_KEYS = {
    "order_item": ("product_id",),
    "shop_order": ("status", "order_date"),
    "product": ("seller_id", "product_id"),
}
ROWS_PER_FILE = 5_000_000
MIN_FILES = 4


@dataclass(frozen=True)
class SortKey:
    column: str
    descending: bool = False

    @classmethod
    def parse(cls, spec: str) -> "SortKey":
        """Parse ``column``, ``column asc`` or ``column desc``."""
        column, _, direction = spec.partition(" ")
        if direction.lower() not in ("", "asc", "desc"):
            raise ValueError(f"Not a sort key: {spec!r}")
        return cls(column, direction.lower() == "desc")

    def order(self, reverse: bool = False) -> Column:
        return F.desc(self.column) if self.descending != reverse else F.asc(self.column)


def cluster_rows(
    df: DataFrame, keys: Sequence[SortKey], id_column: str, file_count: int
) -> DataFrame:
    """Range-partition and sort rows by ``keys``. Breaking ties by ``id_column`` lets a skewed key span files."""
    sort_order = [*(key.order() for key in keys), F.asc(id_column)]
    return df.repartitionByRange(file_count, *sort_order).sortWithinPartitions(
        *sort_order
    )


def _get_boundary_key_candidates(
    file_keys: DataFrame, keys: Sequence[SortKey]
) -> DataFrame:
    """Return the candidates for each file's first and last key: those whose last column is the min, max or null.

    Unlike the minimum of a composite key, that of a single numeric or timestamp column needs no sort.
    """
    *prefix_cols, last_col = dict.fromkeys(key.column for key in keys)
    min_or_null = F.when(F.count(last_col) == F.count("*"), F.min(last_col))
    bounds = file_keys.groupBy("file", *prefix_cols).agg(
        F.array(F.min(last_col), F.max(last_col), min_or_null).alias(last_col)
    )
    return bounds.withColumn(last_col, F.explode(F.array_distinct(last_col)))


def count_overlapping_files(file_keys: DataFrame, keys: Sequence[SortKey]) -> DataFrame:
    """Count the files and the file pairs with overlapping key ranges, given ``file`` and the key columns.

    Finds each file's first and last key, then runs a sweep line over those two endpoints per file to count
    the ranges that are still open when another starts.
    """
    candidates = _get_boundary_key_candidates(file_keys, keys)
    file_window = Window.partitionBy("file")
    endpoints = union_with_label(
        "end",
        {
            label: candidates.withColumn(
                "place",
                F.row_number().over(
                    file_window.orderBy([k.order(reverse) for k in keys])
                ),
            )
            .where(F.col("place") == 1)
            .drop("place")
            for label, reverse in (("first", False), ("last", True))
        },
    )
    # For equal keys, range ends (-1) sort first, then single-key files (0), then range starts (+1).
    events = endpoints.groupBy(candidates.columns).agg(
        F.sum(F.when(F.col("end") == "first", 1).otherwise(-1)).alias("step")
    )
    preceding_window = Window.orderBy(
        *(key.order() for key in keys), "step", "file"
    ).rowsBetween(Window.unboundedPreceding, -1)
    return (
        events.withColumn("open_files", F.sum("step").over(preceding_window))
        .where(F.col("step") >= 0)
        .agg(
            F.count("*").alias("file_count"),
            F.zeroifnull(F.sum("open_files")).alias("overlapping_files"),
        )
    )


def _summarize_clustered_copy(
    df: DataFrame, table: str, keys: Sequence[SortKey]
) -> DataFrame:
    key_cols = [key.column for key in keys]
    summary = df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*key_cols).alias("key_count"),
        sum_money(CONTROL_TOTAL_COLUMNS.get(table, F.lit(None))).alias("amount"),
    )
    file_keys = df.select(F.input_file_name().alias("file"), *key_cols)
    return cross_join_summaries(summary, count_overlapping_files(file_keys, keys))


def cluster_tables_for_lookup(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    keys: Mapping[str, Sequence[str]] = LOOKUP_KEYS,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write copies of tables clustered by their lookup keys, and check for files with overlapping key ranges.

    ``keys`` maps each table to its key columns, each optionally followed by ``asc`` or ``desc``. The copies are
    unpartitioned; ``tune_partitioned_warehouse`` clusters within monthly partitions.
    """
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    sort_keys = {
        table: [SortKey.parse(spec) for spec in specs] for table, specs in keys.items()
    }
    with warehouse.change() as txn:

        def write_clustered_copy(table: str) -> None:
            df = tables[table].drop(ORDER_MONTH)
            file_count = max(MIN_FILES, ceil(df.count() / rows_per_file))
            txn.replace(
                table,
                cluster_rows(df, sort_keys[table], TABLES[table].id_column, file_count),
            )

        drop_tables_before_copy(txn, tables, [TABLES[table] for table in sort_keys])
        run_concurrently(spark, write_clustered_copy, sort_keys)
    summaries = {
        table: _summarize_clustered_copy(warehouse[table], table, sort_keys[table])
        for table in sort_keys
    }
    return union_with_label("table_name", summaries)
