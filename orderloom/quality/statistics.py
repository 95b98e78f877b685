"""Column-level statistics, computed exactly or approximated in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text_forms import format_text
from orderloom.operators.frames import union_with_label
from orderloom.sources.tables import Source, open_tables

PROFILED_TABLES = ("shop_order", "order_item", "product", "order_feed")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, distinct count, and min and max formatted as strings.

    Each column is aggregated to its distinct values separately. Parquet is columnar, so the total I/O equals
    one scan, and each shuffle carries only one narrow, typed column.
    """
    profiles = {}
    for field in df.schema:
        value = F.col("value")
        value_counts = df.groupBy(F.col(field.name).alias("value")).agg(
            F.count("*").alias("rows")
        )
        profiles[field.name] = value_counts.agg(
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(value.isNull(), F.col("rows")))).alias(
                "null_count"
            ),
            F.count(value).alias("distinct_count"),
            format_text(F.min(value), field.dataType).alias("min_value"),
            format_text(F.max(value), field.dataType).alias("max_value"),
        )
    return union_with_label("column_name", profiles)


def sketch_columns(df: DataFrame) -> DataFrame:
    """Like ``profile_columns``, but in one pass without shuffling values, so ``distinct_count`` is approximate."""
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(field.name).isNull()).alias("null_count"),
            F.approx_count_distinct(field.name).alias("distinct_count"),
            format_text(F.min(field.name), field.dataType).alias("min_value"),
            format_text(F.max(field.name), field.dataType).alias("max_value"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def column_statistics(
    spark: SparkSession, source: Source, *, table_names: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Profile every column of the given tables after a load."""
    tables = open_tables(spark, source)
    return union_with_label(
        "table_name", {name: profile_columns(tables[name]) for name in table_names}
    )
