"""Streaming join of order lines to their order's PLACED messages.

Spark's stream-stream outer join requires a watermark, which drops late rows and delays the latest unmatched
ones. Instead, both sides are stored in arrival logs and each batch is joined to the nearby daily partitions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import timestamp_ntz_literal, seconds
from orderloom.model.business import INITIAL_STATUS, SEASON_START
from orderloom.model.tables import LINE_FEED, ORDER_FEED
from orderloom.operators.frames import union_all, union_with_label
from orderloom.operators.partitions import delete_rows
from orderloom.operators.sales_lines import ORDER_KEY
from orderloom.sources.tables import Folder, Target, open_target
from orderloom.sources.warehouse import Draft
from orderloom.streaming.arrivals import (
    append_to_log,
    collect_arrival_days,
    create_log,
    deduplicate_against_log,
)
from orderloom.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

MATCH_WINDOW = timedelta(hours=1)
LINE_LOG_TABLE = "arrived_line"
OPENING_LOG_TABLE = "arrived_opening"
MATCHES_TABLE = "line_match"
UNMATCHED_TABLE = "line_without_match"

_MESSAGE_COLUMNS = ["feed_id", "received_at", *ORDER_KEY]
_LOGGED_COLUMNS = {
    LINE_LOG_TABLE: [*_MESSAGE_COLUMNS, "subtotal"],
    OPENING_LOG_TABLE: [*_MESSAGE_COLUMNS, "customer_id"],
}


def _time_bucket(timestamp: Column) -> Column:
    """Return the bucket index. Buckets are twice ``MATCH_WINDOW`` wide, so any match range overlaps exactly two."""
    return F.floor(
        (timestamp - timestamp_ntz_literal(SEASON_START)).cast("decimal(24,6)")
        / (2 * MATCH_WINDOW.seconds)
    )


def _join_within_window(lines: DataFrame, placed_messages: DataFrame) -> DataFrame:
    """Range-join lines to PLACED messages. The time bucket in the join key avoids a per-order Cartesian product."""
    opened_at = F.col("opened_at")
    window = seconds(MATCH_WINDOW.seconds)
    buckets = F.explode(
        F.array(_time_bucket(opened_at - window), _time_bucket(opened_at + window))
    )
    headers = placed_messages.select(
        "feed_id", "received_at", *ORDER_KEY, "customer_id"
    )
    headers = headers.toDF(
        "order_feed_id", "opened_at", "opened_id", "opened_date", "customer_id"
    )
    join_condition = (
        (F.col("order_id") == F.col("opened_id"))
        & (F.col("order_date") == F.col("opened_date"))
        & (_time_bucket(F.col("received_at")) == F.col("slot"))
        & F.col("received_at").between(opened_at - window, opened_at + window)
    )
    return lines.join(headers.withColumn("slot", buckets), join_condition).select(
        F.col("feed_id").alias("line_feed_id"),
        "order_feed_id",
        "order_id",
        "customer_id",
        "subtotal",
    )


def _match_batch(draft: Draft, batch: DataFrame) -> None:
    """Append new matches and unmatched lines, and delete newly matched lines from the unmatched table."""
    days = collect_arrival_days(batch, margin=MATCH_WINDOW)
    if not days:
        return
    existing_lines = draft.read_partitions(LINE_LOG_TABLE, days)
    new_messages = {}
    for log_table, columns in _LOGGED_COLUMNS.items():
        messages = batch.where(F.col("log") == log_table).select(columns)
        new_messages[log_table] = append_to_log(
            draft, log_table, deduplicate_against_log(draft, log_table, messages)
        )
    matches = [
        _join_within_window(
            new_messages[LINE_LOG_TABLE], draft.read_partitions(OPENING_LOG_TABLE, days)
        ),
        _join_within_window(existing_lines, new_messages[OPENING_LOG_TABLE]),
    ]
    matched_ids = draft.append(MATCHES_TABLE, union_all(matches)).select(
        F.col("line_feed_id").alias("feed_id")
    )
    delete_rows(draft, UNMATCHED_TABLE, matched_ids, within=days)
    append_to_log(
        draft,
        UNMATCHED_TABLE,
        new_messages[LINE_LOG_TABLE].join(matched_ids, "feed_id", "left_anti"),
    )


def stream_match_lines_to_orders(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Join each line to its order's PLACED messages received within an hour of the line.

    Returns all matches, plus unmatched lines with null ``order_feed_id`` and ``customer_id``. Each batch
    updates these in the target tables ``line_match`` and ``line_without_match``.
    """
    warehouse = open_target(spark, target)
    orders = read_stream(spark, source, ORDER_FEED, pace)
    streams = {
        LINE_LOG_TABLE: read_stream(spark, source, LINE_FEED, pace).select(
            _LOGGED_COLUMNS[LINE_LOG_TABLE]
        ),
        OPENING_LOG_TABLE: orders.where(F.col("status") == INITIAL_STATUS).select(
            _LOGGED_COLUMNS[OPENING_LOG_TABLE]
        ),
    }
    with warehouse.change() as draft:
        for log_table, stream in streams.items():
            create_log(draft, log_table, stream)
        create_log(draft, UNMATCHED_TABLE, streams[LINE_LOG_TABLE])
        draft.create(
            MATCHES_TABLE,
            _join_within_window(draft[LINE_LOG_TABLE], draft[OPENING_LOG_TABLE]).schema,
        )
    run_stream(
        union_with_label("log", streams), warehouse, "line_matching", _match_batch, pace
    )

    unmatched = warehouse[UNMATCHED_TABLE].select(
        F.col("feed_id").alias("line_feed_id"), "order_id", "subtotal"
    )
    return union_all([warehouse[MATCHES_TABLE], unmatched])
