"""Truncate and reload the fact tables."""

from collections.abc import Collection
from datetime import date
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import InputNotReadyError
from orderloom.functions.fingerprints import checksum
from orderloom.functions.money import to_money
from orderloom.layout.monthly import create_partitioned_table
from orderloom.loading.batches import (
    ORDERS_PER_BATCH,
    WAVE_BATCHES,
    IdRange,
    begin_load,
    resume_load,
    in_id_range,
    get_unfinished_load,
)
from orderloom.loading.totals import with_totals_from_lines
from orderloom.model.companions import FACT_LOAD_METADATA_KEY, reload_staging_table_name
from orderloom.model.tables import FACTS, LINE, ORDER
from orderloom.operators.ordered import add_row_numbers
from orderloom.quality.profile import compute_load_profile
from orderloom.session import run_concurrently
from orderloom.sources.tables import (
    Source,
    Tables,
    Target,
    is_read_from,
    open_tables,
    open_target,
)
from orderloom.sources.warehouse import Warehouse

# Each wave of batches does a full scan of an unsorted source, so cap the number of waves and grow their size instead.
MAX_SOURCE_SCANS = 4


def _plan_batches(orders: DataFrame, size: int) -> list[IdRange]:
    """Return id ranges of at most ``size`` orders. The first and last are open-ended to include orphan lines."""
    numbered = add_row_numbers(
        orders.select("order_id").dropna(), ["order_id"], "before", start=0
    ).rows
    boundaries = (
        numbered.where((F.col("before") > 0) & (F.col("before") % size == 0))
        .select("order_id")
        .collect()
    )
    return list(pairwise([None, *sorted({order_id for order_id, in boundaries}), None]))


def reload_facts(
    warehouse: Warehouse,
    tables: Tables,
    batch_size: int = ORDERS_PER_BATCH,
    max_batches: int | None = None,
    set_totals: bool = True,
    *,
    copy_input: bool = True,
    months: Collection[date] | None = None,
) -> bool:
    """Start a reload, or resume an unfinished one with the same input, and return whether it is complete.

    With ``copy_input``, the input is first staged in the warehouse, sorted by order id. Each wave of batches then
    reads only its own id range, and the warehouse can be its own source. Without it, each row is written only once,
    but resuming requires the original source. A new load is partitioned by ``months`` if given, and otherwise keeps
    the existing partitioning. Totals recomputed from the lines are stored with reporting precision to avoid overflow.
    """
    facts, unfinished_load = {
        fact.name: tables[fact.name].select(fact.columns) for fact in FACTS
    }, get_unfinished_load(warehouse)
    staging_tables = {fact.name: reload_staging_table_name(fact) for fact in FACTS}
    if unfinished_load and any(is_read_from(warehouse, tables, name) for name in facts):
        if (
            unfinished_load["job"] != "reload"
            or staging_tables[ORDER.name] not in warehouse
        ):
            raise InputNotReadyError(
                f"The facts in {warehouse.root} are only partly written"
            )
        load_signature = unfinished_load
    else:
        checksums = run_concurrently(warehouse.spark, checksum, facts.values())
        load_signature = {
            "job": "reload",
            "source": checksums,
            "set_totals": set_totals,
        }

    if load_signature != unfinished_load:
        if set_totals:
            facts[ORDER.name] = facts[ORDER.name].withColumn(
                "total_amount", to_money("total_amount")
            )
        with warehouse.change() as txn:
            if months is not None:
                for fact in FACTS:
                    create_partitioned_table(txn, fact, facts[fact.name], months)
            begin_load(
                txn,
                load_signature,
                _plan_batches(facts[ORDER.name], batch_size),
                facts[ORDER.name].schema,
            )
            if copy_input:
                sorted_inputs = {
                    staging_table: facts[name].orderBy("order_id")
                    for name, staging_table in staging_tables.items()
                }
                run_concurrently(
                    txn.spark,
                    lambda name: txn.replace(name, sorted_inputs[name]),
                    sorted_inputs,
                )

    if staging_tables[ORDER.name] in warehouse:
        facts, batches_per_wave = {
            name: warehouse[staging_table]
            for name, staging_table in staging_tables.items()
        }, WAVE_BATCHES
    else:
        batches_per_wave = max(
            WAVE_BATCHES,
            ceil(
                len(warehouse.notes[FACT_LOAD_METADATA_KEY]["pending"])
                / MAX_SOURCE_SCANS
            ),
        )

    def read_lines(id_range: IdRange) -> DataFrame:
        return facts[LINE.name].where(in_id_range(id_range))

    def read_orders(id_range: IdRange, lines: DataFrame) -> DataFrame:
        orders = facts[ORDER.name].where(in_id_range(id_range))
        return (
            with_totals_from_lines(orders, lines)
            if load_signature["set_totals"]
            else orders
        )

    return resume_load(
        warehouse,
        read_lines,
        read_orders,
        batches_per_wave,
        max_batches,
        list(staging_tables.values()),
    )


def reload_facts_in_batches(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    batch_size: int = ORDERS_PER_BATCH,
    max_batches: int | None = None,
) -> DataFrame:
    """Truncate and reload both fact tables, recompute order totals from their lines, and profile the load.

    Each batch of at most ``batch_size`` orders is committed atomically, using the target's existing layout. A run that
    was interrupted, or limited by ``max_batches``, resumes if the source data is unchanged or the source is the target
    itself. Any other source restarts the load.
    """
    warehouse = open_target(spark, target)
    reload_facts(warehouse, open_tables(spark, source), batch_size, max_batches)
    return compute_load_profile(warehouse)
