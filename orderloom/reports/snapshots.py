"""An append-only history of the monthly revenue report, for dashboards."""

from collections import ChainMap
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.errors import SnapshotExistsError
from orderloom.functions.dates import timestamp_ntz_literal
from orderloom.functions.money import to_money
from orderloom.model.business import SEASON_LAST_DAY, SEASON_START
from orderloom.model.tables import FACTS, REVENUE_SNAPSHOT
from orderloom.reports.periodic import monthly_revenue_report
from orderloom.sources.tables import Source, Tables, Target, open_tables, open_target
from orderloom.sources.warehouse import Draft

SNAPSHOT_TABLE = REVENUE_SNAPSHOT.name


def append_snapshot(
    txn: Draft,
    tables: Tables,
    snapshot_at: datetime | None = None,
    from_date: date = SEASON_START,
    to_date: date = SEASON_LAST_DAY,
) -> None:
    """Append the monthly report with timestamp ``snapshot_at`` (default: now). Raise if that snapshot exists."""
    snapshot_at = snapshot_at or datetime.now()
    if (
        SNAPSHOT_TABLE in txn
        and not txn[SNAPSHOT_TABLE]
        .where(F.col("snapshot_at") == timestamp_ntz_literal(snapshot_at))
        .isEmpty()
    ):
        raise SnapshotExistsError(f"A snapshot was already taken at {snapshot_at}")
    report = monthly_revenue_report(
        txn.spark, tables, from_date=from_date, to_date=to_date
    )
    txn.append(
        SNAPSHOT_TABLE,
        report.select(timestamp_ntz_literal(snapshot_at).alias("snapshot_at"), "*"),
    )


def read_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Return all snapshots, newest first, with each month's revenue change since its previous snapshot."""
    previous_revenue = F.lag("revenue").over(
        Window.partitionBy("month_start").orderBy("snapshot_at")
    )
    return (
        open_tables(spark, source)[SNAPSHOT_TABLE]
        .withColumn("revenue_change", to_money(F.col("revenue") - previous_revenue))
        .orderBy(F.desc("snapshot_at"), "month_start")
    )


def take_revenue_snapshot(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    snapshot_at: datetime | None = None,
    from_date: date = SEASON_START,
    to_date: date = SEASON_LAST_DAY,
) -> DataFrame:
    """Append the monthly report with timestamp ``snapshot_at`` (default: now) and return the full history.

    The append is atomic, and existing snapshots are immutable.
    """
    warehouse = open_target(spark, target)
    with warehouse.change() as txn:
        append_snapshot(
            txn, open_tables(spark, source), snapshot_at, from_date, to_date
        )
    return warehouse[SNAPSHOT_TABLE]


def snapshot_monthly_revenue(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    capture_times: Sequence[datetime] | None = None,
    from_date: date = SEASON_START,
    to_date: date = SEASON_LAST_DAY,
) -> DataFrame:
    """Take a snapshot for each scheduled capture time (default: now) and return the full history.

    Capture times that already have a snapshot are skipped, so a scheduler can retry the job safely.
    """
    warehouse = open_target(spark, target)
    for snapshot_at in capture_times or [datetime.now()]:
        with suppress(SnapshotExistsError):
            take_revenue_snapshot(
                spark,
                source,
                warehouse,
                snapshot_at=snapshot_at,
                from_date=from_date,
                to_date=to_date,
            )
    return warehouse[SNAPSHOT_TABLE]


def snapshot_history(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    capture_times: Sequence[datetime] = (),
    from_date: date = SEASON_START,
    to_date: date = SEASON_LAST_DAY,
) -> DataFrame:
    """Return the target's snapshot history, showing how late-arriving rows restated each month.

    Missing snapshots for ``capture_times`` are backfilled first, from the orders and lines created
    before each capture time.
    """
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    with warehouse.change() as txn:
        txn.create(SNAPSHOT_TABLE, REVENUE_SNAPSHOT.schema)
    for snapshot_at in capture_times:
        created_before_snapshot = F.col("created_at") < timestamp_ntz_literal(
            snapshot_at
        )
        as_of_tables = ChainMap(
            {
                fact.name: tables[fact.name].where(created_before_snapshot)
                for fact in FACTS
            },
            tables,
        )
        with suppress(SnapshotExistsError), warehouse.change() as txn:
            append_snapshot(txn, as_of_tables, snapshot_at, from_date, to_date)
    return read_snapshots(spark, warehouse)
