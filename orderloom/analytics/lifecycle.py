"""Order status history and transition times, built from change messages that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.messages import VERSION_COLUMNS, filter_status_messages
from orderloom.operators.ordered import OrderedRows
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Target, open_tables, open_target

STATUS_HISTORY_TABLE = "order_status_history"
TRANSITION_COLUMNS = ["from_status", "to_status"]


def get_status_changes(order_feed: DataFrame) -> OrderedRows:
    """Return each order's messages in version order, dropping those that repeat the previous status."""
    messages = OrderedRows.sort(
        filter_status_messages(order_feed).distinct(), VERSION_COLUMNS, ["order_id"]
    )
    with_previous_status = messages.with_previous("status_before", F.col("status"))
    return with_previous_status.where(
        ~F.col("status").eqNullSafe(F.col("status_before"))
    )


def order_status_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write the order status history as an SCD Type 2 table with contiguous, non-overlapping validity periods."""
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    changes = get_status_changes(tables["order_feed"])
    periods = changes.with_running_sum("version", F.lit(1)).with_following(
        "valid_to", F.col("changed_at")
    )
    history = periods.rows.select(
        "order_id",
        F.col("version").cast("int"),
        "status",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    with warehouse.change() as transaction:
        transaction.replace(STATUS_HISTORY_TABLE, history)
    return warehouse[STATUS_HISTORY_TABLE]


def status_transition_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count and the exact median, p90 and maximum duration of each status transition.

    Percentiles are derived from cumulative counts per duration, so no task collects all rows of a transition.
    """
    changes = get_status_changes(open_tables(spark, source)["order_feed"])
    transitions = materialize(
        changes.with_following("next", F.struct("status", "changed_at"))
        .rows.where(F.col("next").isNotNull())
        .select(
            "order_id",
            F.col("status").alias("from_status"),
            F.col("next.status").alias("to_status"),
            (F.col("next.changed_at") - F.col("changed_at"))
            .cast("long")
            .alias("seconds"),
        )
    )
    totals = transitions.groupBy(TRANSITION_COLUMNS).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("order_id").alias("order_count"),
    )
    durations = OrderedRows.sort(
        transitions.groupBy(*TRANSITION_COLUMNS, "seconds").count(),
        ["seconds"],
        TRANSITION_COLUMNS,
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("reached") * 100 >= F.col("transitions") * percent,
                F.col("seconds"),
            )
        )

    # Six statuses allow at most 30 distinct transitions, so the totals are safe to broadcast.
    return (
        durations.with_running_sum("reached", F.col("count"))
        .rows.join(F.broadcast(totals), TRANSITION_COLUMNS)
        .groupBy(totals.columns)
        .agg(
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
