"""Drop or truncate stored tables to clear all state from earlier loads. Snapshot history is always preserved."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import StructType

from orderloom.errors import ResetRefused
from orderloom.model.companions import (
    BUILD_RESULTS_METADATA_KEY,
    FACT_METADATA_KEYS,
    companion_table_names,
)
from orderloom.model.declarations import Table
from orderloom.model.tables import DIMENSIONS, FACTS
from orderloom.operators.keys import next_id_property
from orderloom.sources.tables import Tables, is_read_from
from orderloom.sources.warehouse import Draft


def drop_tables(txn: Draft, tables: Iterable[Table]) -> None:
    """Drop each table along with its feed logs, rejected rows, derived tables and id counter."""
    for table in tables:
        is_fact = table in FACTS
        for name in (
            table.name,
            *companion_table_names(table),
            *(txn.notes.get(BUILD_RESULTS_METADATA_KEY, ()) if is_fact else ()),
        ):
            txn.drop(name)
        for metadata_key in (
            next_id_property(table.id_column),
            *(FACT_METADATA_KEYS if is_fact else ()),
        ):
            txn.notes.pop(metadata_key, None)


def drop_tables_before_copy(
    txn: Draft, source: Tables, tables: Iterable[Table]
) -> None:
    """Drop the tables that ``source`` will replace. A table that only changes layout keeps its companion tables."""
    existing_tables = [table for table in tables if table.name in txn]
    drop_tables(
        txn,
        [
            table
            for table in existing_tables
            if not is_read_from(txn, source, table.name)
        ],
    )


def drop_dimensions(txn: Draft) -> None:
    """Drop the dimension tables, or raise ``ResetRefused`` if fact tables still depend on them."""
    existing_facts = [fact.name for fact in FACTS if fact.name in txn]
    if existing_facts:
        raise ResetRefused(
            f"{txn.root} holds {' and '.join(existing_facts)}, which need the present dimensions"
        )
    drop_tables(txn, DIMENSIONS)


def truncate_facts(txn: Draft, schemas: Mapping[str, StructType] | None = None) -> None:
    """Truncate both fact tables, preserving their partitioning and resetting their id counters."""
    for fact in FACTS:
        partition_col = txn.partition_column(fact.name) if fact.name in txn else None
        partition_fields = (
            [txn[fact.name].schema[partition_col]] if partition_col else []
        )
        drop_tables(txn, [fact])
        txn.create(
            fact.name,
            StructType(
                [*(schemas or {}).get(fact.name, fact.schema), *partition_fields]
            ),
            partition_col,
        )
        txn.notes[next_id_property(fact.id_column)] = 1
