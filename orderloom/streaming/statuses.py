"""Stateful tracking of order statuses.

The state store holds one small aggregate per order, which is unaffected by out-of-order or duplicate
messages. Each batch emits updates only for the keys it affects.
"""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from orderloom.functions.dates import day_of, timestamp_ntz_literal, seconds
from orderloom.functions.money import from_cents, money_or_zero, to_cents
from orderloom.model.business import INITIAL_STATUS, ORDER_STATUSES, SEASON_START
from orderloom.model.tables import ORDER_FEED
from orderloom.operators.frames import collect_scalar, union_all
from orderloom.operators.messages import filter_status_messages
from orderloom.operators.partitions import merge_rows, collect_partition_values
from orderloom.reports.periodic import with_order_percentage
from orderloom.sources.tables import Folder, Target, open_target
from orderloom.sources.warehouse import Draft
from orderloom.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

STATUS_SUMMARY_TABLE = "live_status_summary"
STATUS_SUMMARY_SCHEMA = "status string, order_count long, total_amount decimal(18,2), percentage decimal(7,2)"
NUM_STATE_GROUPS = 2**14
STATE_GROUPS_PROPERTY = "state groups of the status summary"

ALERTS_TABLE = "unpaid_order_alert"
DEADLINES_TABLE = "unpaid_order_deadline"
DUE_DAY = "due_day"
MAX_EVENT_TIME_PROPERTY = "latest change in the order feed"


def _compute_status_deltas(messages: DataFrame, num_groups: int) -> DataFrame:
    """Compute per-status deltas in order count and cents as each order's latest message changes.

    Built-in aggregates do not expose their previous state, so this uses custom state. Python call overhead far
    exceeds the work per order, so orders are hashed into ``num_groups`` groups, each with one array of latest
    messages. Each task first deduplicates to the latest message per order, so a hot key does not skew its group.
    """
    fields = {
        "order_id": F.col("order_id"),
        "micros": F.ifnull(
            F.timestamp_diff(
                "MICROSECOND", timestamp_ntz_literal(SEASON_START), "changed_at"
            ),
            F.lit(2**63 - 1),
        ),
        "feed_id": F.ifnull("feed_id", F.lit(2**63 - 1)),
        "status": F.array_position(F.lit(list(ORDER_STATUSES)), F.col("status")) - 1,
        "cents": F.zeroifnull(to_cents("total_amount")),
    }
    columns = list(fields)

    # These functions are nested so they are pickled by value and executors do not need the library installed.
    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            batch.sort_values(["micros", "feed_id"]).drop_duplicates(
                "order_id", keep="last"
            )
            for batch in batches
        )

    def get_latest_per_order(rows: np.ndarray) -> np.ndarray:
        order_ids, micros, feed_ids, *_ = rows.T
        sort_indices = np.lexsort((feed_ids, micros, order_ids))
        return rows[
            sort_indices[
                np.append(
                    order_ids[sort_indices[1:]] != order_ids[sort_indices[:-1]], True
                )
            ]
        ]

    def aggregate_by_status(rows: np.ndarray) -> np.ndarray:
        *_, statuses, cents = rows.T
        totals = np.zeros((2, len(ORDER_STATUSES)), np.int64)
        np.add.at(totals[0], statuses, 1)
        np.add.at(totals[1], statuses, cents)
        return totals

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = current = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(-1, len(columns))
        for batch in batches:
            current = get_latest_per_order(
                np.vstack(
                    [
                        current,
                        np.column_stack([batch[name].to_numpy() for name in columns]),
                    ]
                )
            )
        if not np.array_equal(current, previous):
            state.update((current.tobytes(),))
            count_deltas, cents_deltas = aggregate_by_status(
                current
            ) - aggregate_by_status(previous)
            yield pd.DataFrame(
                {
                    "status": ORDER_STATUSES,
                    "order_count": count_deltas,
                    "cents": cents_deltas,
                }
            )

    encoded_messages = messages.select(
        [expr.alias(name) for name, expr in fields.items()]
    )
    return (
        encoded_messages.mapInPandas(deduplicate_batches, encoded_messages.schema)
        .withColumn("group", F.pmod(F.xxhash64("order_id"), F.lit(num_groups)))
        .groupBy("group")
        .applyInPandasWithState(
            update_state,
            "status string, order_count long, cents long",
            "current binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _shift_summary(draft: Draft, moves: DataFrame) -> None:
    summary = (
        union_all(
            [
                draft[STATUS_SUMMARY_TABLE],
                moves.withColumn("total_amount", from_cents("cents")),
            ]
        )
        .groupBy("status")
        .agg(
            F.sum("order_count").alias("order_count"),
            money_or_zero(F.sum("total_amount")).alias("total_amount"),
        )
        .where(F.col("order_count") > 0)
    )
    draft.replace(STATUS_SUMMARY_TABLE, with_order_percentage(summary))


def stream_order_status_summary(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW,
    state_groups: int = NUM_STATE_GROUPS,
) -> DataFrame:
    """Maintain the count, total amount and percentage of orders by current status.

    State takes 40 bytes per order, and a batch rewrites every state group that contains a changed order.
    Set ``state_groups`` to about one per thousand expected orders. The value is fixed on a target's first run.
    """
    warehouse = open_target(spark, target)
    messages = filter_status_messages(
        read_stream(spark, source, ORDER_FEED, pace), "total_amount"
    )
    with warehouse.change() as draft:
        draft.create(STATUS_SUMMARY_TABLE, StructType.fromDDL(STATUS_SUMMARY_SCHEMA))
        num_groups = draft.notes.setdefault(STATE_GROUPS_PROPERTY, state_groups)
    run_stream(
        _compute_status_deltas(messages, num_groups),
        warehouse,
        "status_summary",
        _shift_summary,
        pace,
    )
    return warehouse[STATUS_SUMMARY_TABLE].orderBy(F.desc("order_count"), "status")


def _advance_event_time(draft: Draft, orders: DataFrame) -> datetime | None:
    """Update and return the maximum event time (``changed_at``) seen in the feed so far."""
    stored_time = draft.notes.get(MAX_EVENT_TIME_PROPERTY)
    event_times = [
        collect_scalar(orders, F.max("changed_at")),
        stored_time and datetime.fromisoformat(stored_time),
    ]
    max_event_time = max(filter(None, event_times), default=None)
    draft.notes[MAX_EVENT_TIME_PROPERTY] = max_event_time and max_event_time.isoformat()
    return max_event_time


def _update_alerts(draft: Draft, orders: DataFrame) -> None:
    """Update alerts by checking this batch's orders and all pending deadlines against the maximum event time.

    Any existing alert for an order in the batch is in one of its ``due_days`` partitions, so no others are scanned.
    """
    max_event_time = _advance_event_time(draft, orders)
    if max_event_time is None:
        return
    unchanged_orders = draft[DEADLINES_TABLE].join(orders, "order_id", "left_anti")
    candidates = unchanged_orders.unionByName(orders.drop("changed_at", "due_days"))
    no_timely_transition = F.col("moved_at").isNull() | (
        F.col("moved_at") > F.col("due_at")
    )
    is_due = F.col("due_at") <= timestamp_ntz_literal(max_event_time)
    due_days = collect_partition_values(orders, F.explode("due_days"))
    merge_rows(
        draft,
        ALERTS_TABLE,
        "order_id",
        candidates,
        keep=no_timely_transition & is_due,
        within=due_days,
    )
    draft.replace(DEADLINES_TABLE, candidates.where(no_timely_transition & ~is_due))


def stream_unpaid_order_alerts(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    due_hours: int = 24,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an alert for each order that stayed in PLACED beyond its deadline.

    An order with no further messages triggers an alert once the feed's event time passes its deadline. The alert
    is retracted if a late message shows that the status changed in time.
    """
    warehouse = open_target(spark, target)
    status = F.col("status")
    changed_at = F.col("changed_at")
    is_transition = status.isin(*ORDER_STATUSES) & (status != INITIAL_STATUS)
    # Messages with a null order_id form a group that has no placed_at and only advances event time.
    placed_at = F.when(
        F.col("order_id").isNotNull() & (status == INITIAL_STATUS), changed_at
    )
    grace_period = seconds(3600 * due_hours)
    orders = (
        read_stream(spark, source, ORDER_FEED, pace)
        .groupBy("order_id")
        .agg(
            F.min(placed_at).alias("placed_at"),
            F.min(F.when(is_transition, changed_at)).alias("moved_at"),
            F.max(changed_at).alias("changed_at"),
            F.collect_set((placed_at + grace_period).cast("date")).alias("due_days"),
        )
        .withColumn("due_at", F.col("placed_at") + grace_period)
        .withColumn(DUE_DAY, day_of("due_at"))
    )
    with warehouse.change() as draft:
        draft.create(
            ALERTS_TABLE, orders.drop("changed_at", "due_days").schema, DUE_DAY
        )
        draft.create(DEADLINES_TABLE, orders.drop("changed_at", "due_days").schema)
    run_stream(
        orders, warehouse, "unpaid_alerts", _update_alerts, pace, output_mode="update"
    )
    return warehouse[ALERTS_TABLE].select("order_id", "placed_at", "due_at", "moved_at")
