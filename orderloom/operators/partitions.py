"""Monthly partitioning of the fact tables, and date filters with partition pruning.

A partitioned fact table has an ``order_month`` column: the first day of the row's month if the table has a
partition for it, otherwise null (the default partition). The column's metadata lists the partitioned months.
"""

from collections.abc import Collection, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    as_datetime,
    timestamp_ntz_literal,
    month_of,
    month_start,
    months_overlapping,
)
from orderloom.model.business import SEASON_END, SEASON_START
from orderloom.sources.warehouse import Draft, Partition

ORDER_MONTH = "order_month"
SEASON_MONTHS = tuple(months_overlapping(SEASON_START, SEASON_END))


def with_order_month(df: DataFrame, months: Collection[date]) -> DataFrame:
    """Assign rows to the partitions for ``months`` (any day identifies its month), or to the default partition."""
    month_starts = sorted({month_start(month) for month in months})
    month = month_of("order_date")
    partition_value = F.when(month.isin(month_starts), month)
    metadata = {"months": [first_day.isoformat() for first_day in month_starts]}
    return df.drop(ORDER_MONTH).select(
        "*", partition_value.alias(ORDER_MONTH, metadata=metadata)
    )


def get_partition_months(df: DataFrame) -> list[date]:
    """Return the months that have their own partition according to the column metadata."""
    return [
        date.fromisoformat(month)
        for month in df.schema[ORDER_MONTH].metadata.get("months", [])
    ]


def partition_name(table: str) -> Column:
    """Return the partition name: ``<table>_yyyy_MM`` or ``<table>_default``."""
    suffix = F.coalesce(F.date_format(ORDER_MONTH, "yyyy_MM"), F.lit("default"))
    return F.concat(F.lit(f"{table}_"), suffix)


def in_partitions(column: str, partitions: Collection[Partition]) -> Column:
    predicate = F.col(column).isin(
        [partition for partition in partitions if partition is not None]
    )
    return predicate | F.col(column).isNull() if None in partitions else predicate


def collect_partition_values(df: DataFrame, column: Column | str) -> list[Partition]:
    """Collect the distinct values of a date column. Dates have low cardinality, so the result is small."""
    return [row[0] for row in df.select(column).distinct().collect()]


def prune_partitions(
    facts: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep the monthly partitions overlapping ``[start, end)``, plus the default one unless they cover the range."""
    predicate = F.col(ORDER_MONTH).isNotNull()
    if start is not None:
        predicate &= F.col(ORDER_MONTH) >= month_start(start)
    if end is not None:
        predicate &= F.col(ORDER_MONTH).cast("timestamp_ntz") < timestamp_ntz_literal(
            end
        )
    is_covered = (
        start
        and end
        and set(months_overlapping(start, end)) <= set(get_partition_months(facts))
    )
    return facts.where(
        predicate if is_covered else predicate | F.col(ORDER_MONTH).isNull()
    )


def filter_by_date_range(
    facts: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter facts to order dates in ``[start, end)``, with partition pruning.

    A bound of ``None`` leaves that side unbounded.
    """
    if start is not None:
        facts = facts.where(F.col("order_date") >= timestamp_ntz_literal(start))
    if end is not None:
        facts = facts.where(F.col("order_date") < timestamp_ntz_literal(end))
    if ORDER_MONTH not in facts.columns:
        return facts
    return (prune_partitions(facts, start, end) if start or end else facts).drop(
        ORDER_MONTH
    )


def _build_days_predicate(days: Sequence[date]) -> Column:
    """Build range predicates for consecutive runs of the sorted ``days``. Unlike a date cast, these push down."""
    if (days[-1] - days[0]).days >= len(days):
        return _build_days_predicate(days[: len(days) // 2]) | _build_days_predicate(
            days[len(days) // 2 :]
        )
    return F.col("order_date").between(
        timestamp_ntz_literal(days[0]),
        timestamp_ntz_literal(datetime.combine(days[-1], time.max)),
    )


def filter_by_days(facts: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter facts to the given ``days``, skipping the partitions and row groups between them."""
    if ORDER_MONTH in facts.columns:
        months = get_partition_months(facts)
        partitions = {
            month if month in months else None for month in map(month_start, days)
        }
        facts = facts.where(in_partitions(ORDER_MONTH, partitions)).drop(ORDER_MONTH)
    return facts.where(_build_days_predicate(sorted(days)))


def to_half_open_range(
    from_date: date | None, to_date: date | None
) -> tuple[date, date | None]:
    """Convert inclusive dates to bounds for ``filter_by_date_range``. The range is empty if either is ``None``."""
    if from_date is None or to_date is None:
        return SEASON_START, SEASON_START
    last_day = as_datetime(to_date).date()
    return as_datetime(from_date).date(), (
        None if last_day == date.max else last_day + timedelta(days=1)
    )


def sort_for_write(
    df: DataFrame, partition_cols: Sequence[str], sort_by: Sequence[str]
) -> DataFrame:
    """Sort each task's rows by ``partition_cols``, then by ``sort_by``.

    Spark sorts slowly when the leading column has ties, as it does for all rows of a table partition. A fast
    pre-sort on ``sort_by`` alone therefore runs first and makes the full sort cheap.
    """
    if sort_by:
        # This always-true filter stops the optimizer from eliminating the pre-sort as redundant.
        df = df.sortWithinPartitions(*sort_by).where(F.spark_partition_id() >= 0)
    return df.sortWithinPartitions(*partition_cols, *sort_by)


def rebalance_for_write(
    df: DataFrame, partition_by: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance rows into evenly sized files, splitting large partitions across tasks and coalescing small ones.

    Sorting within the files lets Parquet's statistics skip pages when rows are looked up by ``sort_by``.
    """
    return sort_for_write(
        df.hint("rebalance", F.col(partition_by)), [partition_by], sort_by
    )


def merge_rows(
    txn: Draft,
    table: str,
    key: str,
    changes: DataFrame,
    keep: Column | None = None,
    sort_by: Sequence[str] = (),
    within: Collection[Partition] | None = None,
) -> None:
    """Upsert ``changes`` into ``table`` on ``key``. Changes that do not satisfy ``keep`` act as deletes.

    Only affected partitions are rewritten. If the partitions of the rows to replace are known, pass them as
    ``within`` to avoid scanning the others for matches.
    """
    partition_col = txn.partition_column(table)
    keys = changes.select(key)
    target = txn[table] if within is None else txn.read_partitions(table, within)
    matched = target.join(keys, key, "left_semi")
    upserts = (changes if keep is None else changes.where(keep)).select(target.columns)
    affected_partitions = collect_partition_values(
        matched.unionByName(upserts), partition_col
    )
    if affected_partitions:
        unchanged = txn.read_partitions(table, affected_partitions).join(
            keys, key, "left_anti"
        )
        txn.replace_partitions(
            table,
            affected_partitions,
            rebalance_for_write(unchanged.unionByName(upserts), partition_col, sort_by),
        )


def delete_rows(
    txn: Draft, table: str, keys: DataFrame, within: Collection[Partition]
) -> None:
    """Delete rows matching the single-column DataFrame ``keys`` from the partitions listed in ``within``."""
    [key] = keys.columns
    matched = txn.read_partitions(table, within).join(keys, key, "left_semi")
    merge_rows(txn, table, key, matched, keep=F.lit(False), within=within)
