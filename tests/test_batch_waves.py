"""Test that loads commit each batch separately without Spark work growing with the batch count."""

from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderloom import layout, loading, plans, synthetic
from orderloom.model.companions import FACT_LOAD_METADATA_KEY
from orderloom.sources.tables import open_tables
from orderloom.sources.warehouse import Warehouse
from orderloom.synthetic import facts, positions
from tests.support.checks import (
    assert_matches_reference_query,
    collect_sorted_strings,
    killed_at_publish,
    get_query_plan,
)


def spy_on_parquet_writes():
    return patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    )


def test_generation_looks_up_customers_and_products_once_for_many_batches(
    spark, corner_export, target
):
    with patch.object(facts, "pick", wraps=facts.pick) as lookup_spy:
        monthly_rows = synthetic.generate_order_facts(
            spark, corner_export, target, count=21, batch_size=2
        ).collect()
    assert lookup_spy.call_count == 2
    assert [(row.order_count, row.bad_orders) for row in monthly_rows] == [(21, 0)]
    assert len(Warehouse(spark, target).notes[FACT_LOAD_METADATA_KEY]["finished"]) == 11


def test_batch_groups_scale_with_dimension_size_without_changing_rows(
    spark, corner_export, tmp_path
):
    unbatched = Warehouse(spark, str(tmp_path / "whole"))
    batched = Warehouse(spark, str(tmp_path / "waves"))
    synthetic.generate_order_facts(spark, corner_export, unbatched, count=21)
    with patch.object(facts, "WAVE_BATCHES", 1), patch.object(
        facts, "pick", wraps=facts.pick
    ) as lookup_spy:
        synthetic.generate_order_facts(
            spark, corner_export, batched, count=21, batch_size=2
        )
    assert lookup_spy.call_count == 6
    for table, expected_df in unbatched.items():
        assert collect_sorted_strings(batched[table]) == collect_sorted_strings(
            expected_df
        )


def test_large_lookup_table_is_not_broadcast(spark):
    lookup = positions.index_by_position(spark.range(150_000).toDF("choice"), "choice")
    joined_df = positions.pick(spark.range(10**9), lookup, F.col("id") % lookup.count)
    assert "Broadcast" not in get_query_plan(joined_df)


def test_reload_writes_each_table_once_per_batch_group_and_commits_every_batch(
    spark, unruly_export, target
):
    with spy_on_parquet_writes() as write_spy:
        profile_df = loading.reload_facts_in_batches(
            spark, unruly_export, target, batch_size=15
        )
    assert_matches_reference_query(profile_df, "reload_facts_in_batches", unruly_export)
    assert Warehouse(spark, target).manifest["version"] == 1 + 40
    assert write_spy.call_count == 3 + 2 * 2


def test_interrupted_batch_group_exposes_only_committed_rows_and_ids(
    spark, export, target
):
    lines = [{"order_id": order_id} for order_id in (None, -5, 1, 1, 3, 4, 5, 99)]
    source = export(shop_order=[{"total_amount": 9}] * 5, order_item=lines)
    with killed_at_publish(5):
        loading.reload_facts_in_batches(spark, source, target, batch_size=1)
    interrupted = Warehouse(spark, target)
    assert collect_sorted_strings(
        interrupted["shop_order"].select("order_id", "total_amount")
    ) == ["1 2.00", "2 9.00", "3 1.00"]
    assert collect_sorted_strings(
        interrupted["order_item"].select("order_item_id")
    ) == list("12345")
    assert (
        interrupted.notes["next order_id"],
        interrupted.notes["next order_item_id"],
    ) == (4, 6)

    loading.reload_facts_in_batches(spark, source, target)
    assert collect_sorted_strings(
        Warehouse(spark, target)["order_item"].select("order_item_id")
    ) == list("12345678")


@pytest.mark.parametrize("batch_size", [200, 600])
def test_batch_group_preserves_sort_order_in_monthly_files(
    spark, corner_export, unruly_export, target, batch_size
):
    layout.migrate_to_monthly_partitions(
        spark, corner_export, target, months=[date(2025, 3, 1)]
    )
    loading.reload_facts_in_batches(spark, unruly_export, target, batch_size=batch_size)
    warehouse = Warehouse(spark, target)
    assert set(warehouse.partition_folders("order_item")) == {date(2025, 3, 1), None}
    for file in warehouse["order_item"].inputFiles():
        product_ids = (
            pq.ParquetFile(file.removeprefix("file://"))
            .read()["product_id"]
            .to_pylist()
        )
        assert product_ids == sorted(product_ids)


def test_refill_write_count_is_independent_of_batch_count(spark, unruly_export, target):
    with spy_on_parquet_writes() as single_batch_spy:
        plans.refill_warehouse(spark, unruly_export, target)
    loading.reset_warehouse(spark, target)
    with spy_on_parquet_writes() as multi_batch_spy:
        plans.refill_warehouse(spark, unruly_export, target, batch_size=50)
    assert multi_batch_spy.call_count == single_batch_spy.call_count
    warehouse = Warehouse(spark, target)
    assert len(warehouse.notes[FACT_LOAD_METADATA_KEY]["finished"]) == 12
    for table in ("shop_order", "order_item"):
        assert collect_sorted_strings(warehouse[table]) == collect_sorted_strings(
            open_tables(spark, unruly_export)[table]
        )
