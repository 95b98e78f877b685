"""Feed message handling: deduplication, skipping processed messages and selecting the latest version of a row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model.business import ORDER_STATUSES
from orderloom.model.companions import FeedLogTables
from orderloom.model.declarations import Table
from orderloom.operators.frames import union_all
from orderloom.operators.rules import has_only_foreign_key_violations
from orderloom.sources.tables import Tables
from orderloom.sources.warehouse import Draft

# Order changes are versioned by event time, not by arrival time.
VERSION_COLUMNS = ["changed_at", "feed_id"]


def get_unprocessed_messages(
    feed: DataFrame, tables: Tables, *log_tables: str
) -> DataFrame:
    """Deduplicate the feed and drop messages whose ``feed_id`` is already in any of ``log_tables``."""
    messages = feed.distinct()
    processed_ids = [
        tables[name].select("feed_id") for name in log_tables if name in tables
    ]
    return (
        messages.join(union_all(processed_ids), "feed_id", "left_anti")
        if processed_ids
        else messages
    )


def union_pending_messages(
    feed: DataFrame, tables: Tables, log_tables: FeedLogTables
) -> DataFrame:
    """Union the feed with earlier messages that are still waiting for a parent row."""
    return (
        feed.unionByName(tables[log_tables.waiting].select(feed.columns))
        if log_tables.waiting in tables
        else feed
    )


def route_rejected_messages(
    txn: Draft, log_tables: FeedLogTables, table: Table, rejected: DataFrame
) -> None:
    """Queue messages that only lack a parent row for retry on the next run, and permanently quarantine the rest."""
    txn.replace(
        log_tables.waiting, rejected.where(has_only_foreign_key_violations(table))
    )
    txn.append(
        log_tables.quarantine, rejected.where(~has_only_foreign_key_violations(table))
    )


def get_latest_per_key(
    df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``.

    Unlike a ranking window, this partially aggregates hot keys before the shuffle and works on streams.
    """
    value_cols = [
        column for column in df.columns if column != key and column not in version_cols
    ]
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*version_cols, *value_cols)).alias("newest"))
        .select(key, "newest.*")
    )


def get_unapplied_updates(
    messages: DataFrame,
    applied: DataFrame | None,
    key: str,
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest message for each key, unless ``applied`` already has the same or a newer version."""
    latest = get_latest_per_key(messages, key, version_cols)
    if applied is None:
        return latest
    applied_versions = applied.groupBy(key).agg(
        F.max(F.struct(*version_cols)).alias("_reached")
    )
    is_newer = F.col("_reached").isNull() | (
        F.struct(*version_cols) > F.col("_reached")
    )
    return latest.join(applied_versions, key, "left").where(is_newer).drop("_reached")


def filter_status_messages(order_feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return messages with an order id and a known status, also selecting ``extra_cols``."""
    is_valid = F.col("order_id").isNotNull() & F.col("status").isin(*ORDER_STATUSES)
    return order_feed.where(is_valid).select(
        "order_id", *VERSION_COLUMNS, "status", *extra_cols
    )


def filter_by_target_table(dimension_feed: DataFrame, target_table: str) -> DataFrame:
    return dimension_feed.where(F.col("target_table") == target_table)
