"""Load the order feed, where each message is a full snapshot of an order after a change."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.layout.monthly import SORT_COLUMNS, ensure_partitioned
from orderloom.model.companions import ACCEPTED_ORDER_MESSAGES, ORDER_LOGS
from orderloom.model.tables import ORDER, ORDER_FEED
from orderloom.operators.frames import union_all
from orderloom.operators.keys import in_id_range, advance_id_sequence
from orderloom.operators.messages import (
    VERSION_COLUMNS,
    route_rejected_messages,
    get_unapplied_updates,
    get_unprocessed_messages,
    union_pending_messages,
)
from orderloom.operators.partitions import (
    merge_rows,
    get_partition_months,
    with_order_month,
)
from orderloom.operators.rules import (
    REJECT_REASON,
    get_valid_rows,
    validate_rows,
    get_rejected_rows,
)
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Source, Tables, Target, open_for_merge


def _validate_new_messages(
    tables: Tables, target: Tables, *log_tables: str
) -> DataFrame:
    messages = get_unprocessed_messages(
        union_pending_messages(tables[ORDER_FEED.name], target, ORDER_LOGS),
        target,
        *log_tables
    )
    return validate_rows(messages, ORDER, {"shop_customer": tables["shop_customer"]})


def quarantine_order_feed(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Validate each order message against all order rules, then accept or quarantine it.

    Returns the validation result of every message logged so far; ``reject_reason`` lists the failing columns.
    A message whose only failure is an unknown customer is retried on each subsequent run.
    """
    tables, warehouse = open_for_merge(spark, source, target)
    validated = _validate_new_messages(
        tables, warehouse, ACCEPTED_ORDER_MESSAGES, ORDER_LOGS.quarantine
    )
    with staged(spark, validated) as staged_messages, warehouse.change() as txn:
        txn.append(ACCEPTED_ORDER_MESSAGES, get_valid_rows(staged_messages))
        route_rejected_messages(
            txn, ORDER_LOGS, ORDER, get_rejected_rows(staged_messages)
        )
    logged_messages = union_all(
        warehouse[log]
        for log in (ACCEPTED_ORDER_MESSAGES, ORDER_LOGS.quarantine, ORDER_LOGS.waiting)
    )
    return logged_messages.select("feed_id", "order_id", REJECT_REASON)


def upsert_orders(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Upsert the latest valid version of each order in the feed into the month-partitioned orders table.

    The target table is initialised from ``source``. Applied messages are logged, so a late-arriving older
    version is ignored. Only partitions with changed orders are written.
    A message whose only failure is an unknown customer stays pending and is retried on each subsequent run.
    """
    tables, warehouse = open_for_merge(spark, source, target)
    ensure_partitioned(warehouse, tables, [ORDER])
    existing_orders = warehouse[ORDER.name]
    validated = _validate_new_messages(tables, warehouse, ORDER_LOGS.quarantine)
    with staged(spark, validated) as staged_messages, warehouse.change() as txn:
        route_rejected_messages(
            txn, ORDER_LOGS, ORDER, get_rejected_rows(staged_messages)
        )
        updates = get_unapplied_updates(
            get_valid_rows(staged_messages),
            warehouse.get(ORDER_LOGS.applied),
            "order_id",
            VERSION_COLUMNS,
        )
        new_versions = txn.append(ORDER_LOGS.applied, updates).select(ORDER.columns)
        advance_id_sequence(txn, "order_id", new_versions)
        orders_in_range = existing_orders.select(ORDER.columns).where(
            in_id_range("order_id", new_versions)
        )
        old_versions = orders_in_range.join(
            new_versions.select("order_id"), "order_id", "left_semi"
        )
        changed_orders = new_versions.exceptAll(old_versions)
        with staged(
            spark,
            with_order_month(changed_orders, get_partition_months(existing_orders)),
        ) as changed_orders:
            merge_rows(
                txn,
                ORDER.name,
                "order_id",
                changed_orders,
                sort_by=SORT_COLUMNS[ORDER.name],
            )
    return warehouse[ORDER.name]
