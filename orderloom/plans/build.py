"""Build the full warehouse from an export of the order database."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.layout.monthly import migrate_facts
from orderloom.layout.tuning import tune_facts
from orderloom.model.companions import (
    BUILD_RESULTS_METADATA_KEY,
    BUILD_STAGES_METADATA_KEY,
    flat_table_name,
)
from orderloom.model.tables import DIMENSIONS, FACTS, STORED_TABLES, TABLES
from orderloom.operators.resets import drop_tables_before_copy
from orderloom.plans.layout_suite import write_sales_queries
from orderloom.plans.report_pack import build_report_arguments, write_reports
from orderloom.quality.profile import monthly_order_distribution
from orderloom.quality.readiness import input_readiness, require_columns
from orderloom.quality.reconcile import validate_warehouse
from orderloom.reports.snapshots import SNAPSHOT_TABLE, append_snapshot
from orderloom.session import run_concurrently
from orderloom.sources.tables import Source, Tables, Target, open_tables, open_target
from orderloom.sources.warehouse import Draft

log = logging.getLogger(__name__)

VALIDATION = "validation"


def _load_tables(draft: Draft, tables: Tables) -> None:
    require_columns(tables, {table.name: table.columns for table in STORED_TABLES})
    input_readiness(draft.spark, tables)
    tables_by_target = {table.name: table for table in DIMENSIONS} | {
        flat_table_name(table): table for table in FACTS
    }
    source_dfs = {
        name: tables[table.name].select(table.columns)
        for name, table in tables_by_target.items()
    }
    drop_tables_before_copy(draft, tables, STORED_TABLES)
    run_concurrently(
        draft.spark, lambda name: draft.replace(name, source_dfs[name]), source_dfs
    )


def _partition_facts(draft: Draft) -> None:
    migrate_facts(draft, {fact.name: draft[flat_table_name(fact)] for fact in FACTS})


def build_order_warehouse(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Validate the input, then run the load, partition, tune, query, report, snapshot and validate stages.

    Each stage commits its output together with a completion marker, so a restarted build skips completed
    stages. Only the first stage reads ``source``. Returns the monthly order count and gross value joined
    with the metrics from the latest snapshot.
    """
    warehouse = open_target(spark, target)
    stages = {
        "load": lambda draft: _load_tables(draft, open_tables(spark, source)),
        "partition": _partition_facts,
        "tune": lambda draft: tune_facts(draft, warehouse),
        "query": lambda draft: write_sales_queries(draft, warehouse),
        "report": lambda draft: write_reports(
            draft, warehouse, build_report_arguments()
        ),
        "snapshot": lambda draft: append_snapshot(draft, warehouse),
        "validate": lambda draft: draft.replace(
            VALIDATION, validate_warehouse(spark, warehouse)
        ),
    }
    for stage_name, run_stage in stages.items():
        if stage_name not in warehouse.notes.get(BUILD_STAGES_METADATA_KEY, []):
            with warehouse.change() as draft:
                run_stage(draft)
                result_tables = draft.keys() - warehouse.keys() - TABLES.keys()
                draft.notes.setdefault(BUILD_RESULTS_METADATA_KEY, []).extend(
                    sorted(result_tables)
                )
                draft.notes.setdefault(BUILD_STAGES_METADATA_KEY, []).append(stage_name)
            log.info("Finished the stage %s", stage_name)

    snapshots = warehouse[SNAPSHOT_TABLE]
    latest_snapshot = snapshots.where(
        F.col("snapshot_at") == snapshots.agg(F.max("snapshot_at")).scalar()
    )
    monthly_orders = monthly_order_distribution(spark, warehouse).withColumnRenamed(
        "month", "month_start"
    )
    return monthly_orders.join(
        latest_snapshot.drop("snapshot_at"), "month_start", "left"
    ).orderBy("month_start")
