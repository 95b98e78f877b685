"""Load the fact tables in checkpointed order id ranges, so an interrupted load loses little work.

A batch is the unit of atomic commit. One batch is too small to justify its own Spark jobs, so a group of batches
(a wave) is computed together, written to separate directories per batch, and then committed one batch at a time.
An interruption loses at most one wave.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.layout.monthly import SORT_COLUMNS
from orderloom.model.companions import FACT_LOAD_METADATA_KEY
from orderloom.model.declarations import Table
from orderloom.model.tables import LINE, ORDER
from orderloom.operators.keys import next_id_property
from orderloom.operators.partitions import (
    ORDER_MONTH,
    get_partition_months,
    sort_for_write,
    with_order_month,
)
from orderloom.operators.resets import truncate_facts
from orderloom.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

# Increase this with cluster size, so that each wave fully utilizes the cluster.
ORDERS_PER_BATCH = 100_000
WAVE_BATCHES = 32
BATCH_COLUMN = "batch"

# The half-open range [low, high) of order ids in a batch. None means unbounded.
IdRange = tuple[int | None, int | None]


def in_id_range(batch: IdRange) -> Column:
    """Build a predicate for the batch's order id range. Rows with a null order id belong to the first batch."""
    low, high = batch
    order_id = F.col("order_id")
    is_below_high = F.lit(True) if high is None else order_id < high
    return (
        is_below_high | order_id.isNull()
        if low is None
        else is_below_high & (order_id >= low)
    )


def get_unfinished_load(warehouse: Warehouse) -> dict[str, Any] | None:
    """Return the parameters the current load was started with, or None if no batches are pending."""
    checkpoint = warehouse.notes.get(FACT_LOAD_METADATA_KEY)
    return checkpoint["identity"] if checkpoint and checkpoint["pending"] else None


def begin_load(
    txn: Draft,
    load_params: dict[str, Any],
    batches: Sequence[IdRange],
    order_schema: StructType,
) -> None:
    """Truncate both fact tables and record the batch plan. ``load_params`` must fully determine the loaded rows."""
    truncate_facts(txn, {ORDER.name: order_schema})
    txn.notes[FACT_LOAD_METADATA_KEY] = {
        "identity": load_params,
        "finished": [],
        "pending": list(batches),
    }


def _with_batch_index(df: DataFrame, batches: Sequence[IdRange]) -> DataFrame:
    """Add each row's batch index within the wave, found by binary search."""
    lower_bounds = F.from_json(
        F.lit(json.dumps([low for low, _ in batches])), "array<bigint>"
    )
    # Always 0. With a literal, Spark would optimize the column out of the sort, and the writer would re-sort the rows.
    df = df.withColumn(BATCH_COLUMN, F.pmod(F.hash("order_id"), F.lit(1)))
    for bit in reversed(range((len(batches) - 1).bit_length())):
        candidate_index = F.col(BATCH_COLUMN) + 2**bit
        meets_lower_bound = F.col("order_id") >= F.get(lower_bounds, candidate_index)
        df = df.withColumn(
            BATCH_COLUMN,
            F.when(meets_lower_bound, candidate_index).otherwise(F.col(BATCH_COLUMN)),
        )
    return df


@dataclass(frozen=True)
class _WrittenWave:
    """A wave's written but uncommitted rows for one fact table, with each batch's directories and maximum id."""

    fact: Table
    rows: DataFrame
    folders: dict[int, list[str]]
    highest_ids: dict[int, int | None]

    @classmethod
    def write(
        cls,
        warehouse: Warehouse,
        fact: Table,
        df: DataFrame,
        batches: Sequence[IdRange],
    ) -> "_WrittenWave":
        df = _with_batch_index(df, batches)
        if warehouse.partition_column(fact.name):
            df = with_order_month(
                df, get_partition_months(warehouse.read_folders(fact.name, []))
            )
            partition_cols = [BATCH_COLUMN, ORDER_MONTH]
            sorted_df = sort_for_write(
                df.hint("rebalance", *map(F.col, partition_cols)),
                partition_cols,
                SORT_COLUMNS[fact.name],
            )
        else:
            sorted_df = df.hint("rebalance", F.col(BATCH_COLUMN)).sortWithinPartitions(
                BATCH_COLUMN, "order_id"
            )
        batch_dirs = warehouse.write_ahead(fact.name, sorted_df, BATCH_COLUMN)
        written_df = warehouse.read_folders(fact.name, chain(*batch_dirs.values()))
        max_ids = (
            _with_batch_index(written_df, batches)
            .groupBy(BATCH_COLUMN)
            .agg(F.max(fact.id_column))
        )
        return cls(fact, written_df, batch_dirs, dict(max_ids.collect()))

    def attach(self, txn: Draft, batch: int) -> None:
        txn.attach(self.fact.name, self.folders.get(batch, []))
        next_id_key = next_id_property(self.fact.id_column)
        txn.notes[next_id_key] = max(
            txn.notes.get(next_id_key, 1), (self.highest_ids.get(batch) or 0) + 1
        )


def resume_load(
    warehouse: Warehouse,
    get_lines: Callable[[IdRange], DataFrame],
    get_orders: Callable[[IdRange, DataFrame], DataFrame],
    batches_per_wave: int,
    max_batches: int | None = None,
    input_tables: Sequence[str] = (),
) -> bool:
    """Commit each pending batch atomically with its checkpoint, and return whether the load is complete.

    ``get_lines`` and ``get_orders`` return the rows for an id range spanning up to ``batches_per_wave`` batches;
    ``get_orders`` also receives the written lines. ``max_batches`` stops this run early, to fit a maintenance window.
    The ``input_tables`` are dropped in the same transaction as the final batch.
    """
    batches = warehouse.notes[FACT_LOAD_METADATA_KEY]["pending"][:max_batches]
    for start in range(0, len(batches), batches_per_wave):
        wave_batches = batches[start : start + batches_per_wave]
        id_range = (wave_batches[0][0], wave_batches[-1][1])
        lines = _WrittenWave.write(warehouse, LINE, get_lines(id_range), wave_batches)
        orders = _WrittenWave.write(
            warehouse, ORDER, get_orders(id_range, lines.rows), wave_batches
        )
        for batch in range(len(wave_batches)):
            with warehouse.change() as txn:
                lines.attach(txn, batch)
                orders.attach(txn, batch)
                checkpoint = txn.notes[FACT_LOAD_METADATA_KEY]
                checkpoint["finished"].append(checkpoint["pending"].pop(0))
                if not checkpoint["pending"]:
                    for table in input_tables:
                        txn.drop(table)
            log.info(
                "Finished batch %d, %d to go",
                len(checkpoint["finished"]),
                len(checkpoint["pending"]),
            )
    return get_unfinished_load(warehouse) is None
