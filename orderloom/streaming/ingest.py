"""Streaming ingestion of order lines into monthly partitions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import money_or_zero
from orderloom.model.tables import LINE, LINE_FEED
from orderloom.operators.frames import union_all
from orderloom.operators.partitions import (
    ORDER_MONTH,
    SEASON_MONTHS,
    rebalance_for_write,
    partition_name,
    with_order_month,
)
from orderloom.operators.rules import get_valid_rows, validate_rows, get_rejected_rows
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Folder, Target, open_tables, open_target
from orderloom.sources.warehouse import Draft
from orderloom.streaming.arrivals import (
    append_to_log,
    create_log,
    deduplicate_against_log,
    select_dedup_keys,
)
from orderloom.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

LANDED_TABLE = "order_item_landed"
QUARANTINE_TABLE = "order_item_landed_quarantine"
DEDUP_LOG_TABLE = "order_item_landed_receipt"


def _validate_lines(messages: DataFrame, products: DataFrame) -> DataFrame:
    return validate_rows(messages, LINE, {"product": products}, exempt=[LINE.id_column])


def _route_valid_lines(validated: DataFrame) -> DataFrame:
    return with_order_month(get_valid_rows(validated), SEASON_MONTHS)


def _ingest_batch(draft: Draft, batch: DataFrame, products: DataFrame) -> None:
    """Deduplicate, validate and write a batch. Products are joined in this batch plan so AQE can handle skew."""
    with staged(
        draft.spark,
        _validate_lines(
            deduplicate_against_log(draft, DEDUP_LOG_TABLE, batch), products
        ),
    ) as validated:
        draft.append(
            LANDED_TABLE,
            rebalance_for_write(_route_valid_lines(validated), ORDER_MONTH),
        )
        draft.append(QUARANTINE_TABLE, get_rejected_rows(validated))
        append_to_log(draft, DEDUP_LOG_TABLE, select_dedup_keys(validated))


def stream_ingest_order_items(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Write each order line exactly once, to its monthly partition or to quarantine with a rejection reason.

    Returns the row count, units and amount for each destination.
    """
    warehouse = open_target(spark, target)
    messages = read_stream(spark, source, LINE_FEED, pace)
    products = open_tables(spark, source)["product"]
    validated = _validate_lines(messages, products)
    with warehouse.change() as draft:
        draft.create(LANDED_TABLE, _route_valid_lines(validated).schema, ORDER_MONTH)
        draft.create(QUARANTINE_TABLE, validated.schema)
        create_log(draft, DEDUP_LOG_TABLE, select_dedup_keys(messages))
    run_stream(
        messages,
        warehouse,
        "line_ingest",
        partial(_ingest_batch, products=products),
        pace,
    )

    outputs = [
        warehouse[LANDED_TABLE].withColumn("destination", partition_name(LINE.name)),
        warehouse[QUARANTINE_TABLE].withColumn("destination", F.lit("quarantine")),
    ]
    return (
        union_all(outputs)
        .groupBy("destination")
        .agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum("quantity")).alias("units"),
            money_or_zero(F.sum("subtotal")).alias("amount"),
        )
    )
