"""Top products by units sold over sliding 24-hour windows.

Units are aggregated by product and six-hour bucket, and partitioned by day. Each batch updates the affected
buckets and reranks only the surrounding windows, so no streaming state is needed.
"""

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.dates import day_of, seconds
from orderloom.model.tables import LINE_FEED
from orderloom.operators.partitions import rebalance_for_write, collect_partition_values
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Folder, Target, open_target
from orderloom.sources.warehouse import Draft
from orderloom.streaming.arrivals import (
    append_to_log,
    create_log,
    deduplicate_against_log,
    select_dedup_keys,
)
from orderloom.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

RANKING_TABLE = "trending_product"
RANKING_SCHEMA = "window_start timestamp_ntz, product_id long, quantity_sold long, rank_in_window int, day date"
TIME_BUCKET_TABLE = "trending_product_slot"
TIME_BUCKET_SCHEMA = (
    "day date, slot_start timestamp_ntz, product_id long, quantity long"
)
DEDUP_LOG_TABLE = "trending_product_receipt"
DAY = "day"
TIME_BUCKET_HOURS = 6


def _expand_days(days: Collection[date], offset_days: int) -> set[date]:
    """Return ``days`` plus each day shifted by ``offset_days``. ``date.min`` and ``date.max`` are not shifted."""
    return {
        *days,
        *(
            day + timedelta(days=offset_days)
            for day in days
            if date.min < day < date.max
        ),
    }


def _rerank_windows(draft: Draft, days: Collection[date], top_n: int) -> None:
    """Recompute rankings for windows that start on ``days``. Each window ends no later than the next day."""
    window_starts = [
        F.col("slot_start") - seconds(3600 * hours)
        for hours in range(0, 24, TIME_BUCKET_HOURS)
    ]
    rank_window = Window.partitionBy("window_start").orderBy(
        F.desc("quantity_sold"), "product_id"
    )
    top_products = (
        draft.read_partitions(TIME_BUCKET_TABLE, _expand_days(days, 1))
        .withColumn("window_start", F.explode(F.array(*window_starts)))
        .where(day_of("window_start").isin(*days))
        .groupBy("window_start", "product_id")
        .agg(F.sum("quantity").alias("quantity_sold"))
        .withColumns(
            {
                "rank_in_window": F.row_number().over(rank_window),
                DAY: day_of("window_start"),
            }
        )
        .where(F.col("rank_in_window") <= top_n)
    )
    draft.replace_partitions(
        RANKING_TABLE, days, rebalance_for_write(top_products, DAY)
    )


def _merge_trending_batch(draft: Draft, batch: DataFrame, top_n: int) -> None:
    with staged(
        draft.spark, deduplicate_against_log(draft, DEDUP_LOG_TABLE, batch)
    ) as sales:
        days = collect_partition_values(sales, day_of("order_date"))
        if not days:
            return
        append_to_log(draft, DEDUP_LOG_TABLE, select_dedup_keys(sales))
        day = day_of("order_date")
        bucket = F.floor(F.hour("order_date") / TIME_BUCKET_HOURS)
        bucket_start = day.cast("timestamp_ntz") + seconds(
            bucket * TIME_BUCKET_HOURS * 3600
        )
        bucket_totals = (
            draft.read_partitions(TIME_BUCKET_TABLE, days)
            .union(sales.select(day, bucket_start, "product_id", "quantity"))
            .groupBy(DAY, "slot_start", "product_id")
            .agg(F.sum("quantity").alias("quantity"))
        )
        draft.replace_partitions(
            TIME_BUCKET_TABLE, days, rebalance_for_write(bucket_totals, DAY)
        )
    _rerank_windows(draft, _expand_days(days, -1), top_n)


def stream_trending_products(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    top_n: int = 20,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the ``top_n`` products by units sold for each 24-hour window, sliding every six hours."""
    warehouse = open_target(spark, target)
    is_valid_sale = (F.col("quantity") > 0) & (
        F.col("subtotal") == F.col("quantity") * F.col("unit_price")
    )
    messages = (
        read_stream(spark, source, LINE_FEED, pace)
        .where(is_valid_sale)
        .select("feed_id", "received_at", "product_id", "order_date", "quantity")
        .dropna()
    )
    with warehouse.change() as draft:
        draft.create(RANKING_TABLE, StructType.fromDDL(RANKING_SCHEMA), DAY)
        draft.create(TIME_BUCKET_TABLE, StructType.fromDDL(TIME_BUCKET_SCHEMA), DAY)
        create_log(draft, DEDUP_LOG_TABLE, select_dedup_keys(messages))
    run_stream(
        messages,
        warehouse,
        "trending_products",
        partial(_merge_trending_batch, top_n=top_n),
        pace,
    )
    return warehouse[RANKING_TABLE].drop(DAY)
