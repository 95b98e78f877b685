"""Count violations of each declared constraint.

The ``count_*`` functions work on any DataFrame. The jobs apply them to the stored tables combined with the
feeds, showing what would happen if the feeds were inserted without validation. Every constraint gets a result
row, even with zero violations. Nulls satisfy every constraint except NOT NULL.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model.declarations import CheckConstraint, ForeignKey
from orderloom.model.tables import (
    FACTS,
    LINE,
    LINE_FEED,
    ORDER,
    ORDER_FEED,
    STORED_TABLES,
)
from orderloom.operators.frames import union_all, union_with_label
from orderloom.operators.rules import select_parent_keys
from orderloom.sources.tables import Source, Tables, open_tables

FEED_BY_TABLE = {ORDER.name: ORDER_FEED, LINE.name: LINE_FEED}


def _count_violations_by_rule(
    df: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    """Evaluate several row-level rules in one scan and return ``rule`` and ``violations`` for each."""
    counts = [
        F.struct(F.lit(rule).alias("rule"), F.count_if(condition).alias("violations"))
        for rule, condition in violation_conditions.items()
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def count_nulls(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    return _count_violations_by_rule(
        df, {f"{table_name}.{column}": F.col(column).isNull() for column in columns}
    )


def count_failed_checks(df: DataFrame, checks: Sequence[CheckConstraint]) -> DataFrame:
    return _count_violations_by_rule(
        df, {check.name: ~F.expr(check.condition) for check in checks}
    )


def _count_rows_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return (
        df.select(*key_cols)
        .dropna()
        .groupBy(*key_cols)
        .agg(F.count("*").alias("_rows"))
    )


def count_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count duplicated key values (``violations``) and the rows beyond the first per key (``surplus_rows``)."""
    duplicate_keys = _count_rows_per_key(df, key_cols).where(F.col("_rows") > 1)
    return duplicate_keys.agg(
        F.count("*").alias("violations"),
        F.zeroifnull(F.sum(F.col("_rows") - 1)).alias("surplus_rows"),
    )


def count_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Count child rows with no matching parent. Both sides are reduced to one row per key before the shuffle."""
    parent_keys = select_parent_keys(parent_df, foreign_key).distinct()
    orphan_keys = _count_rows_per_key(child_df, foreign_key.columns).join(
        parent_keys, list(foreign_key.columns), "left_anti"
    )
    return orphan_keys.agg(F.zeroifnull(F.sum("_rows")).alias("violations"))


def _union_feed_rows(tables: Tables, table_name: str) -> DataFrame:
    feed = FEED_BY_TABLE.get(table_name)
    return (
        union_all([tables[table_name], tables[feed.name]])
        if feed and feed.name in tables
        else tables[table_name]
    )


def not_null_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in each required column of the incoming orders and lines."""
    tables = open_tables(spark, source)
    counts = []
    for fact in FACTS:
        feed = FEED_BY_TABLE[fact.name]
        required_cols = [
            field.name
            for field in feed.fields
            if field.name in fact.columns and not field.optional
        ]
        counts.append(count_nulls(tables[feed.name], feed.name, required_cols))
    return union_all(counts)


def unique_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicates for every primary and unique key, under both its flat and partitioned definitions."""
    tables = open_tables(spark, source)
    counts = {
        key.name: count_duplicate_keys(
            _union_feed_rows(tables, table.name), key.columns
        )
        for table in STORED_TABLES
        for key in table.unique_keys
    }
    return union_with_label("rule", counts)


def foreign_key_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphan rows for every foreign key."""
    tables = open_tables(spark, source)
    combined_dfs = {
        table.name: _union_feed_rows(tables, table.name) for table in STORED_TABLES
    }
    counts = {
        key.name: count_orphan_rows(
            combined_dfs[table.name], combined_dfs[key.parent], key
        )
        for table in STORED_TABLES
        for key in table.foreign_keys
    }
    return union_with_label("rule", counts)


def check_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that violate each check constraint."""
    tables = open_tables(spark, source)
    return union_all(
        count_failed_checks(_union_feed_rows(tables, table.name), table.checks)
        for table in STORED_TABLES
        if table.checks
    )
