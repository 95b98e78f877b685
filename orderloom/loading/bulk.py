"""Bulk loads that enforce the declared constraints. Invalid rows go to ``<table>_rejected`` with a reject reason."""

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import InputNotReadyError
from orderloom.layout.monthly import append_facts, write_partitioned_table
from orderloom.model.companions import rejects_table_name
from orderloom.model.declarations import Table
from orderloom.model.tables import DIMENSION_TIERS, DIMENSIONS, FACTS
from orderloom.operators.frames import cross_join_summaries, union_with_label
from orderloom.operators.resets import drop_dimensions, drop_tables
from orderloom.operators.rules import (
    get_valid_rows,
    reject_duplicate_keys,
    get_rejected_rows,
    validate_rows,
    get_nonredundant_foreign_keys,
    get_minimal_unique_keys,
)
from orderloom.session import run_concurrently
from orderloom.sources.scratch import Workspace
from orderloom.sources.tables import Source, Tables, Target, open_tables, open_target
from orderloom.sources.warehouse import Draft


def _get_parent_keys(
    txn: Draft, table: Table, df: DataFrame, scratch: Workspace
) -> Tables:
    """Return the distinct keys of each parent table. Self-referencing keys may match existing or incoming rows."""
    combined_df = (
        df.unionByName(txn[table.name].select(table.columns))
        if table.name in txn
        else df
    )
    parents = ChainMap({table.name: combined_df}, txn)
    foreign_keys = get_nonredundant_foreign_keys(table)
    missing_parents = sorted(
        fk.parent for fk in foreign_keys if fk.parent not in parents
    )
    if missing_parents:
        raise InputNotReadyError(
            f"Load {' and '.join(missing_parents)} before {table.name}"
        )
    return {
        fk.parent: scratch.write(
            parents[fk.parent].select(*fk.parent_columns).distinct()
        )
        for fk in foreign_keys
    }


def load_table(txn: Draft, table: Table, df: DataFrame) -> None:
    """Append rows that satisfy the table's constraints, and write the rest to its rejects table with a reason.

    Parent tables must already be visible in the transaction. Valid rows are deduplicated on each unique key,
    including the id: the row with the lowest id is loaded, with ties broken by the lowest row hash.
    """
    df = df.select(table.columns)
    existing_df = txn.get(table.name)
    dedup_order = F.struct(
        table.id_column, F.xxhash64(*table.columns), F.monotonically_increasing_id()
    )
    with Workspace(txn.spark) as scratch:
        parent_keys = _get_parent_keys(txn, table, df, scratch)
        validated_df = scratch.write(
            validate_rows(df, table, parent_keys).withColumn("_turn", dedup_order)
        )
        for key in get_minimal_unique_keys(table):
            validated_df = reject_duplicate_keys(
                validated_df, key.columns, "_turn", existing_df, key.name
            )
        validated_df = validated_df.drop("_turn")
        if table not in FACTS:
            txn.append(table.name, get_valid_rows(validated_df))
        elif existing_df is None:
            write_partitioned_table(txn, table, get_valid_rows(validated_df))
        else:
            append_facts(txn, table, get_valid_rows(validated_df))
        txn.append(rejects_table_name(table), get_rejected_rows(validated_df))


def _load_dimensions(txn: Draft, tables: Tables) -> None:
    for tier in DIMENSION_TIERS:
        run_concurrently(
            txn.spark, lambda table: load_table(txn, table, tables[table.name]), tier
        )


def _build_load_report(warehouse: Tables, tables: Sequence[Table]) -> DataFrame:
    counts = {
        table.name: cross_join_summaries(
            warehouse[table.name].agg(F.count("*").alias("rows_written")),
            warehouse[rejects_table_name(table)].agg(
                F.count("*").alias("rows_rejected")
            ),
        )
        for table in tables
    }
    return union_with_label("table_name", counts)


def load_dimension_tables(
    spark: SparkSession, source: Source, target: Target = None, *, reset: bool = True
) -> DataFrame:
    """Load the seven dimension tables in dependency order, and return the target's valid and rejected row counts.

    With ``reset``, the tables are cleared first, which fails if the target contains facts; otherwise
    the rows are appended. All seven tables are committed atomically.
    """
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    with warehouse.change() as txn:
        if reset:
            drop_dimensions(txn)
        _load_dimensions(txn, tables)
    return _build_load_report(warehouse, DIMENSIONS)


def load_fact_tables(
    spark: SparkSession, source: Source, target: Target = None, *, reset: bool = True
) -> DataFrame:
    """Load orders and lines into monthly partitions, enforcing all their constraints as a database would.

    Rejecting an order also rejects its lines. The dimensions are loaded first if the target has none.
    """
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    with warehouse.change() as txn:
        if not any(dimension.name in txn for dimension in DIMENSIONS):
            _load_dimensions(txn, tables)
        if reset:
            drop_tables(txn, FACTS)
        for fact in FACTS:
            load_table(txn, fact, tables[fact.name])
    return _build_load_report(warehouse, FACTS)
