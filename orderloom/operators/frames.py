"""Utilities for combining, comparing and summarising DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    unioned = union_all(summaries)
    return unioned.agg(*[F.max(column).alias(column) for column in unioned.columns])


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    values = F.array(
        *[F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(values.cast(f"array<struct<{schema}>>"))
    )


def collect_scalar(df: DataFrame, agg_expr: Column) -> Any:
    """Compute a single aggregate over all rows and collect its value to the driver."""
    return df.agg(agg_expr).first()[0]


def filter_by_values(df: DataFrame, **filters: Any) -> DataFrame:
    """Return the rows that match every ``column=value`` filter. Filters set to ``None`` are ignored."""
    for column, value in filters.items():
        if value is not None:
            df = df.where(F.col(column) == value)
    return df


def compare_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row of counts: ``left_rows``, ``right_rows`` and ``differing_rows`` (multiset symmetric difference)."""
    unioned = union_with_label(
        "_side", {"left": left, "right": right.select(left.columns)}
    )
    row_counts = unioned.groupBy(left.columns).agg(
        F.count_if(F.col("_side") == "left").alias("_left"),
        F.count_if(F.col("_side") == "right").alias("_right"),
    )
    return row_counts.agg(
        F.zeroifnull(F.sum("_left")).alias("left_rows"),
        F.zeroifnull(F.sum("_right")).alias("right_rows"),
        F.zeroifnull(F.sum(F.abs(F.col("_left") - F.col("_right")))).alias(
            "differing_rows"
        ),
    )
