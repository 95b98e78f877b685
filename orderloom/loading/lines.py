"""Load the order line feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import sum_money
from orderloom.layout.monthly import SORT_COLUMNS, append_facts, ensure_partitioned
from orderloom.loading.totals import with_totals_from_lines
from orderloom.model.companions import LINE_LOGS, ORDER_TOTALS
from orderloom.model.declarations import Table
from orderloom.model.tables import LINE, LINE_FEED, ORDER, ORDER_FEED
from orderloom.operators.frames import union_all
from orderloom.operators.keys import fill_missing_ids, in_id_range, get_next_id
from orderloom.operators.messages import (
    route_rejected_messages,
    get_unprocessed_messages,
    union_pending_messages,
)
from orderloom.operators.partitions import merge_rows
from orderloom.operators.rules import (
    get_valid_rows,
    validate_rows,
    reject_duplicate_keys,
    get_rejected_rows,
)
from orderloom.operators.sales_lines import ORDER_KEY
from orderloom.session import run_actions_concurrently
from orderloom.sources.scratch import materialize, staged
from orderloom.sources.tables import Source, Tables, Target, open_for_merge, open_tables
from orderloom.sources.warehouse import Draft

LINE_ID = LINE.id_column


def assign_surrogate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Assign consecutive ids to incoming lines that lack one, in arrival order, starting above all ids in use."""
    tables = open_tables(spark, source)
    feed = tables[LINE_FEED.name].select("feed_id", LINE_ID)
    return fill_missing_ids(
        feed.distinct(),
        LINE_ID,
        ["feed_id"],
        get_next_id(LINE_ID, feed, tables[LINE.name]),
    )


def _validate_lines(
    messages: DataFrame, tables: Tables, order_tables: list[Table], range_filter: Column
) -> DataFrame:
    orders = union_all(
        tables[table.name].select(ORDER_KEY) for table in order_tables
    ).where(range_filter)
    referenced_orders = orders.join(
        messages.select(ORDER_KEY).distinct(), ORDER_KEY, "left_semi"
    ).distinct()
    parents = {"product": tables["product"], ORDER.name: materialize(referenced_orders)}
    return validate_rows(messages, LINE, parents, exempt=[LINE_ID])


def _update_totals(txn: Draft, existing_df: DataFrame, appended_df: DataFrame) -> None:
    """Recompute totals for orders with new lines, and update the order table too if it exists."""
    added_counts = materialize(
        appended_df.groupBy("order_id").agg(F.count("*").alias("lines_added"))
    )
    range_filter = in_id_range("order_id", added_counts)
    prior_lines = existing_df.select("order_id", "subtotal")
    lines = (
        prior_lines.where(range_filter)
        .join(added_counts, "order_id", "left_semi")
        .unionByName(appended_df.to(prior_lines.schema))
    )
    sums = lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"), sum_money("subtotal").alias("total_amount")
    )
    totals = added_counts.join(sums, "order_id")
    if ORDER_TOTALS in txn:
        totals = (
            union_all([txn[ORDER_TOTALS], totals])
            .groupBy("order_id")
            .agg(
                F.sum("lines_added").alias("lines_added"),
                F.max("line_count").alias("line_count"),
                F.max_by("total_amount", "line_count").alias("total_amount"),
            )
        )
    totals = txn.replace(ORDER_TOTALS, totals)

    if ORDER.name in txn:
        orders = (
            txn[ORDER.name]
            .where(range_filter)
            .join(added_counts, "order_id", "left_semi")
        )
        line_sums = totals.select("order_id", F.col("total_amount").alias("subtotal"))
        with staged(
            txn.spark, with_totals_from_lines(orders, line_sums)
        ) as updated_orders:
            merge_rows(
                txn,
                ORDER.name,
                "order_id",
                updated_orders,
                sort_by=SORT_COLUMNS[ORDER.name],
            )


def _append_lines(txn: Draft, lines: DataFrame, first_id: int) -> None:
    existing_df = txn[LINE.name]
    appended_df = txn.append(
        LINE_LOGS.applied, fill_missing_ids(lines, LINE_ID, ["feed_id"], first_id)
    )
    run_actions_concurrently(
        txn.spark,
        lambda: append_facts(txn, LINE, appended_df.select(LINE.columns)),
        lambda: _update_totals(txn, existing_df, appended_df),
    )


def append_order_items(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    trust_order_feed: bool = True,
    min_new_id: int = 1
) -> DataFrame:
    """Append the feed's valid lines, quarantine invalid ones, and return the totals of orders with new lines.

    The target's line table is initialized from ``source``. A line without an id is assigned one that is above all
    known ids and at least ``min_new_id``. A supplied id must not exist in the target, and only the first valid message
    with that id is kept. Lines and totals are committed atomically, and no message is appended twice.

    A line can arrive before its order. With ``trust_order_feed``, an order that is still in the order feed satisfies
    the foreign key. A line missing only its order or product stays pending and is revalidated on each later run.
    """
    tables, warehouse = open_for_merge(spark, source, target)
    ensure_partitioned(
        warehouse, tables, [LINE, ORDER] if ORDER.name in warehouse else [LINE]
    )
    feed = union_pending_messages(tables[LINE_FEED.name], warehouse, LINE_LOGS)
    existing_df = warehouse[LINE.name]
    messages = get_unprocessed_messages(
        feed, warehouse, LINE_LOGS.applied, LINE_LOGS.quarantine
    )
    order_tables = [ORDER, ORDER_FEED] if trust_order_feed else [ORDER]
    validation_results = _validate_lines(
        messages, tables, order_tables, in_id_range("order_id", feed)
    )
    with staged(spark, validation_results) as validated_df, warehouse.change() as txn:
        existing_in_range = existing_df.where(in_id_range(LINE_ID, validated_df))
        validated_df = reject_duplicate_keys(
            validated_df, [LINE_ID], "feed_id", existing_in_range, reason=LINE_ID
        )
        run_actions_concurrently(
            spark,
            lambda: route_rejected_messages(
                txn, LINE_LOGS, LINE, get_rejected_rows(validated_df)
            ),
            lambda: _append_lines(
                txn,
                get_valid_rows(validated_df),
                max(get_next_id(LINE_ID, feed, existing_df), min_new_id),
            ),
        )
    return warehouse[ORDER_TOTALS]
