"""Incremental warehouse loads from the three feeds, and a full reload so the feeds can be replayed."""

from collections import ChainMap
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import loading
from orderloom.functions.dates import month_of
from orderloom.functions.money import money_or_zero
from orderloom.layout.monthly import ensure_partitioned
from orderloom.loading.batches import ORDERS_PER_BATCH, get_unfinished_load
from orderloom.loading.reload import reload_facts
from orderloom.model.companions import (
    MONTHLY_REVENUE,
    PRODUCT_LOGS,
    REVENUE_SOURCES_METADATA_KEY,
)
from orderloom.model.tables import CUSTOMER, DIMENSIONS, FACTS, LINE, ORDER, PRODUCT
from orderloom.operators.partitions import (
    ORDER_MONTH,
    in_partitions,
    get_partition_months,
    collect_partition_values,
)
from orderloom.operators.resets import drop_tables_before_copy, drop_dimensions
from orderloom.reports.refresh import restate_months
from orderloom.session import run_concurrently
from orderloom.sources.tables import (
    Source,
    Tables,
    Target,
    open_for_merge,
    open_tables,
    open_target,
)
from orderloom.sources.warehouse import Draft

# Lines without an id get generated ids from this value up, to avoid collisions with ids in later deliveries.
MIN_NEW_LINE_ID = 2**48


def _copy_tables(txn: Draft, tables: Tables, table_names: list[str]) -> None:
    run_concurrently(
        txn.spark, lambda name: txn.replace(name, tables[name]), table_names
    )


def _get_fact_partition_folders(txn: Draft) -> dict[str, list[str]]:
    """Return both fact tables' folders, keyed by partition start date (``""`` for the default partition)."""
    folders_by_partition: dict[str, list[str]] = {}
    for fact in FACTS:
        for partition, folders in txn.partition_folders(fact.name).items():
            folders_by_partition.setdefault(str(partition or ""), []).extend(folders)
    return folders_by_partition


def _restate_changed_months(txn: Draft) -> None:
    """Recompute revenue for months whose source data has changed.

    Changes are detected against the state the stored revenue was computed from, so an interrupted run
    cannot cause one to be missed.
    """
    previous_state = txn.notes.get(
        REVENUE_SOURCES_METADATA_KEY, {"facts": {}, "products": None}
    )
    current_state = txn.notes[REVENUE_SOURCES_METADATA_KEY] = {
        "facts": _get_fact_partition_folders(txn),
        "products": txn[PRODUCT.name].count(),
    }
    old_folders = previous_state["facts"]
    new_folders = current_state["facts"]
    changed_keys = [
        key
        for key in old_folders | new_folders
        if old_folders.get(key) != new_folders.get(key)
    ]
    changed_partitions = {
        date.fromisoformat(key) if key else None for key in changed_keys
    }
    if previous_state["products"] not in (None, current_state["products"]):
        new_products = txn[PRODUCT_LOGS.applied].where(F.col("outcome") == "inserted")
        changed_partitions.update(
            collect_partition_values(
                txn[LINE.name].join(new_products, "product_id", "left_semi"),
                ORDER_MONTH,
            )
        )

    stale_months = changed_partitions - {None}
    orders = txn[ORDER.name]
    if None in changed_partitions:
        revenue_partitions = (
            txn.partition_folders(MONTHLY_REVENUE) if MONTHLY_REVENUE in txn else {}
        )
        stale_months.update(revenue_partitions.keys() - get_partition_months(orders))
        stale_months.update(
            collect_partition_values(
                orders.where(F.col(ORDER_MONTH).isNull()), month_of("order_date")
            )
        )
    changed_facts = {
        fact.name: txn[fact.name].where(in_partitions(ORDER_MONTH, changed_partitions))
        for fact in FACTS
    }
    restate_months(txn, ChainMap(changed_facts, txn), stale_months - {None})


def apply_feed_delivery(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    min_new_line_id: int = MIN_NEW_LINE_ID,
) -> DataFrame:
    """Apply one delivery of the three feeds, parent tables first, and recompute revenue for changed months.

    Tables missing from the target are initialised from ``source``. This job requires each line's order to exist in
    the target. Messages whose only error is a missing parent are deferred to a later delivery. It is safe to retry
    an interrupted run or replay an old delivery. Returns monthly order and revenue metrics with table row counts.
    """
    tables, warehouse = open_for_merge(spark, source, target)
    with warehouse.change() as txn:
        _copy_tables(
            txn,
            tables,
            [
                table.name
                for table in DIMENSIONS
                if table.name not in txn and table.name in tables
            ],
        )
    ensure_partitioned(warehouse, tables, FACTS)
    loading.register_customers(spark, source, warehouse)
    loading.upsert_product_catalog(spark, source, warehouse)
    loading.upsert_orders(spark, source, warehouse)
    loading.append_order_items(
        spark, source, warehouse, trust_order_feed=False, min_new_id=min_new_line_id
    )
    with warehouse.change() as txn:
        _restate_changed_months(txn)

    tables_to_count = {
        "customer_count": CUSTOMER,
        "product_count": PRODUCT,
        "line_count": LINE,
    }
    monthly_orders = (
        warehouse[ORDER.name]
        .groupBy(month_of("order_date").alias("month_start"))
        .count()
    )
    return monthly_orders.join(
        warehouse[MONTHLY_REVENUE], "month_start", "left"
    ).select(
        "month_start",
        F.col("count").alias("orders"),
        F.zeroifnull("order_count").alias("order_count"),
        F.zeroifnull("units_sold").alias("units_sold"),
        money_or_zero("revenue").alias("revenue"),
        *[
            warehouse[table.name].agg(F.count("*")).scalar().alias(name)
            for name, table in tables_to_count.items()
        ],
    )


def refill_warehouse(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    batch_size: int = ORDERS_PER_BATCH,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Copy the nine stored tables unchanged into a new or fully reset warehouse, loading facts in batches of orders.

    A target that already contains facts is rejected unless their load was interrupted. That load resumes if the
    source facts are unchanged, and restarts otherwise. If ``months`` is given, facts are written directly to monthly
    partitions, which avoids a full rewrite on the next delivery. Returns ``feed_status`` after the load.
    """
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    with warehouse.change() as txn:
        if get_unfinished_load(warehouse):
            drop_tables_before_copy(txn, tables, DIMENSIONS)
        else:
            drop_dimensions(txn)
        _copy_tables(txn, tables, [table.name for table in DIMENSIONS])
    reload_facts(
        warehouse, tables, batch_size, set_totals=False, copy_input=False, months=months
    )
    return loading.feed_status(spark, warehouse)
