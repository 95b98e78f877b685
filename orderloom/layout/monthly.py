"""Migrate the fact tables to monthly partitions, and add partitions for new months."""

import logging
from collections import ChainMap
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start
from orderloom.functions.money import sum_money
from orderloom.model.business import SEASON_END
from orderloom.model.companions import ORPHAN_REPORT
from orderloom.model.declarations import Table
from orderloom.model.tables import CONTROL_TOTAL_COLUMNS, FACTS, LINE, ORDER
from orderloom.operators.frames import union_all
from orderloom.operators.keys import advance_id_sequence
from orderloom.operators.partitions import (
    ORDER_MONTH,
    SEASON_MONTHS,
    rebalance_for_write,
    partition_name,
    get_partition_months,
    with_order_month,
)
from orderloom.operators.resets import drop_tables_before_copy
from orderloom.quality.reconcile import orphan_order_items
from orderloom.session import run_concurrently
from orderloom.sources.tables import Source, Tables, Target, open_tables, open_target
from orderloom.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

# Each fact table is sorted within its files by its most common lookup columns.
SORT_COLUMNS = {ORDER.name: ["order_date"], LINE.name: ["product_id"]}


def append_facts(txn: Draft, fact: Table, df: DataFrame) -> DataFrame:
    """Append rows to a fact table using its existing layout, and return the written rows."""
    if txn.partition_column(fact.name):
        with_month_df = with_order_month(df, get_partition_months(txn[fact.name]))
        df = rebalance_for_write(with_month_df, ORDER_MONTH, SORT_COLUMNS[fact.name])
    written_df = txn.append(fact.name, df)
    advance_id_sequence(txn, fact.id_column, written_df)
    return written_df


def create_partitioned_table(
    txn: Draft, fact: Table, df: DataFrame, months: Collection[date]
) -> None:
    """Recreate a fact table as an empty table with the schema of ``df`` and partitions for ``months``."""
    txn.drop(fact.name)
    txn.create(fact.name, with_order_month(df, months).schema, ORDER_MONTH)


def write_partitioned_table(
    txn: Draft, fact: Table, df: DataFrame, months: Collection[date] = SEASON_MONTHS
) -> None:
    """Overwrite a fact table with ``df``, using one partition for each of ``months`` plus a default partition."""
    create_partitioned_table(txn, fact, df, months)
    append_facts(txn, fact, df)


def migrate_facts(
    txn: Draft,
    tables: Tables,
    facts: Sequence[Table] = FACTS,
    months: Collection[date] = SEASON_MONTHS,
) -> None:
    """Write the fact tables from ``tables`` concurrently, partitioned by month."""
    run_concurrently(
        txn.spark,
        lambda fact: write_partitioned_table(txn, fact, tables[fact.name], months),
        facts,
    )


def ensure_partitioned(
    warehouse: Warehouse, tables: Tables, facts: Sequence[Table]
) -> None:
    """Ensure that ``facts`` are partitioned by month in the warehouse, loading missing ones from ``tables``."""
    pending = [
        fact
        for fact in facts
        if fact.name not in warehouse or not warehouse.partition_column(fact.name)
    ]
    with warehouse.change() as txn:
        migrate_facts(txn, ChainMap(warehouse, tables), pending)


def _summarize_fact_partitions(tables: Tables, fact: Table) -> DataFrame:
    df = tables[fact.name]
    if ORDER_MONTH not in df.columns:
        df = with_order_month(df, SEASON_MONTHS)
    return (
        df.groupBy(ORDER_MONTH)
        .agg(
            F.count("*").alias("row_count"),
            sum_money(CONTROL_TOTAL_COLUMNS[fact.name]).alias("amount"),
            (F.max(F.max(fact.id_column)).over(Window.partitionBy()) + 1).alias(
                "next_id"
            ),
        )
        .select(
            partition_name(fact.name).alias("partition_name"),
            "row_count",
            "amount",
            "next_id",
        )
    )


def partition_summary(tables: Tables) -> DataFrame:
    """Return the row count and control total of each non-empty fact partition, with its table's next available id."""
    return union_all(
        _summarize_fact_partitions(tables, fact) for fact in FACTS
    ).orderBy("partition_name")


def partition_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each non-empty fact partition. Unpartitioned tables are counted as if already migrated."""
    return partition_summary(open_tables(spark, source)).select(
        "partition_name", "row_count"
    )


def migrate_to_monthly_partitions(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    months: Sequence[date] = SEASON_MONTHS
) -> DataFrame:
    """Copy orders and lines into monthly partitions, preserving their ids, and return a partition summary.

    Dates outside ``months`` go to a default partition. Orphan lines, which match no order on id and date, are
    copied too, and listed in the table ``orphan_order_item``. Both tables and their id sequence metadata
    are committed atomically.
    """
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    with warehouse.change() as txn:
        drop_tables_before_copy(txn, tables, FACTS)
        orphan_count = txn.replace(
            ORPHAN_REPORT, orphan_order_items(spark, tables)
        ).count()
        migrate_facts(txn, tables, months=months)
    if orphan_count:
        log.warning(
            "%d lines have no order of equal id and date; see the table %s",
            orphan_count,
            ORPHAN_REPORT,
        )
    return partition_summary(warehouse)


def add_month_partition(txn: Draft, table: str, month: date) -> None:
    """Add a partition for ``month``. Only the default partition is read and rewritten."""
    existing_df = txn[table]
    months = get_partition_months(existing_df)
    if month_start(month) in months:
        return
    reassigned_df = with_order_month(
        existing_df.where(F.col(ORDER_MONTH).isNull()), [*months, month]
    )
    txn.replace_partitions(
        table,
        [None],
        rebalance_for_write(reassigned_df, ORDER_MONTH, SORT_COLUMNS[table]),
    )
    txn.annotate(table, ORDER_MONTH, reassigned_df.schema[ORDER_MONTH].metadata)


def split_default_partition(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    month: date = SEASON_END
) -> DataFrame:
    """Add a partition for ``month`` to both fact tables, moving its rows out of the default partition.

    Fact tables missing from the target are migrated from ``source`` first.
    """
    warehouse = open_target(spark, target)
    ensure_partitioned(warehouse, open_tables(spark, source), FACTS)
    with warehouse.change() as txn:
        run_concurrently(
            spark, lambda fact: add_month_partition(txn, fact.name, month), FACTS
        )
    return partition_summary(warehouse).drop("next_id")
