"""Tests that a warehouse rebuild writes facts once and a feed delivery scans only existing rows it could match."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from orderloom import loading, plans
from orderloom.errors import InputNotReadyError
from orderloom.loading import reload
from orderloom.model.companions import FACT_LOAD_METADATA_KEY
from orderloom.operators import keys, partitions
from orderloom.sources.tables import open_tables
from orderloom.sources.warehouse import Warehouse
from tests.support.checks import (
    collect_sorted_strings,
    killed_at_publish,
    get_query_plan,
    text,
)

MARCH_START = date(2025, 3, 1)


def count_order_item_rows_on_disk(target):
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(target).glob("order_item*/**/*.parquet")
    )


def test_refill_writes_each_line_once_with_bounded_scan_count(
    spark, unruly_export, target
):
    with patch.object(reload, "WAVE_BATCHES", 1), patch.object(
        reload, "in_id_range", wraps=reload.in_id_range
    ) as scan:
        plans.refill_warehouse(spark, unruly_export, target, batch_size=50)
    lines = open_tables(spark, unruly_export)["order_item"]
    warehouse = Warehouse(spark, target)
    assert count_order_item_rows_on_disk(target) == lines.count()
    assert scan.call_count == 2 * 4
    assert len(warehouse.notes[FACT_LOAD_METADATA_KEY]["finished"]) == 12
    assert collect_sorted_strings(warehouse["order_item"]) == collect_sorted_strings(
        lines
    )


def test_partitioned_refill_resumes_from_source_and_delivery_does_not_rewrite_files(
    spark, corner_export, target
):
    with killed_at_publish(4):
        plans.refill_warehouse(
            spark, corner_export, target, batch_size=2, months=[MARCH_START]
        )
    assert collect_sorted_strings(
        Warehouse(spark, target)["shop_order"].select("order_id")
    ) == ["1", "2"]
    with pytest.raises(InputNotReadyError):
        loading.reload_facts_in_batches(spark, target, target)

    plans.refill_warehouse(
        spark, corner_export, target, batch_size=2, months=[MARCH_START]
    )
    warehouse = Warehouse(spark, target)
    rows_written = count_order_item_rows_on_disk(target)
    for table in ("shop_order", "order_item"):
        assert set(warehouse.partition_folders(table)) == {MARCH_START, None}
        assert collect_sorted_strings(
            warehouse[table].drop("order_month")
        ) == collect_sorted_strings(open_tables(spark, corner_export)[table])
    plans.apply_feed_delivery(spark, corner_export, target)
    assert count_order_item_rows_on_disk(target) == rows_written


def test_file_listing_is_cached_until_table_changes_and_supports_self_joins(
    spark, target
):
    warehouse = Warehouse(spark, target)
    with warehouse.change() as transaction:
        transaction.append("number", spark.range(2))
    with patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=DataFrameReader.parquet
    ) as read_spy:
        left = warehouse["number"]
        right = warehouse["number"]
    assert read_spy.call_count == 1
    assert text(left.join(right, left.id < right.id)) == ["0 1"]
    with warehouse.change() as transaction:
        transaction.append("number", spark.range(1))
        assert (transaction["number"].count(), warehouse["number"].count()) == (3, 2)
    assert (warehouse["number"].count(), left.count()) == (3, 2)


def test_incoming_id_range_is_pushed_down_to_file_scan(spark, corner_export):
    orders = open_tables(spark, corner_export)["shop_order"].select("order_id")
    incoming = spark.createDataFrame([(4,), (None,), (2,)], "order_id long")
    candidates = orders.where(keys.in_id_range("order_id", incoming))
    assert (
        "GreaterThanOrEqual(order_id,2), LessThanOrEqual(order_id,4)"
        in get_query_plan(candidates, "formatted")
    )
    assert collect_sorted_strings(candidates) == ["2", "3", "4"]
    assert orders.where(keys.in_id_range("order_id", incoming.limit(0))).isEmpty()


def test_rebalance_for_write_sorts_by_lookup_key_within_partitions(spark):
    df = spark.range(12, numPartitions=1).selectExpr(
        "id % 2 AS folder", "id * 5 % 12 AS key"
    )
    rebalanced = partitions.rebalance_for_write(df, "folder", ["key"])
    assert get_query_plan(rebalanced).count("Sort [") == 2
    assert rebalanced.collect() == sorted(df.collect())
