from datetime import date
from itertools import combinations, pairwise
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from orderloom import layout, loading, quality, reports
from orderloom.definitions import load_sql_definition
from orderloom.layout.clustering import SortKey, count_overlapping_files
from orderloom.layout.monthly import (
    append_facts,
    partition_summary,
    write_partitioned_table,
)
from orderloom.model.tables import LINE
from orderloom.sources.tables import open_tables
from orderloom.sources.warehouse import Warehouse
from tests.support.checks import (
    collect_sorted_strings,
    fetch,
    killed_at_publish,
    get_query_plan,
    text,
)
from tests.support.shop import make_small_shop


def test_migration_preserves_rows_reports_orphans_and_is_idempotent(
    spark, unruly_export, target
):
    with killed_at_publish(afterwards=True):
        layout.migrate_to_monthly_partitions(spark, unruly_export, target)
    layout.migrate_to_monthly_partitions(spark, unruly_export, target)
    source = open_tables(spark, unruly_export)
    warehouse = Warehouse(spark, target)
    for table in ("shop_order", "order_item"):
        assert collect_sorted_strings(
            warehouse[table].drop("order_month")
        ) == collect_sorted_strings(source[table])
    assert collect_sorted_strings(
        warehouse["orphan_order_item"]
    ) == collect_sorted_strings(quality.orphan_order_items(spark, source))
    assert warehouse.notes == {
        "next order_id": 2**40 + 1,
        "next order_item_id": 2**35 + 2,
    }


def test_partition_split_rewrites_only_default_partition_and_is_idempotent(
    spark, corner_export, target
):
    layout.migrate_to_monthly_partitions(
        spark, corner_export, target, months=[date(2025, 2, 1), date(2025, 3, 1)]
    )
    before = Warehouse(spark, target).partition_folders("shop_order")
    with killed_at_publish():
        layout.split_default_partition(spark, corner_export, target)
    rows = text(layout.split_default_partition(spark, corner_export, target))
    assert rows[-2:] == ["shop_order_2025_06 1 107.00", "shop_order_default 1 45.01"]

    split_warehouse = Warehouse(spark, target)
    after = split_warehouse.partition_folders("shop_order")
    assert {month for month in after if after[month] != before.get(month)} == {
        date(2025, 6, 1),
        None,
    }
    layout.split_default_partition(spark, corner_export, target)
    assert Warehouse(spark, target).manifest == split_warehouse.manifest


def test_compaction_preserves_rows_and_skips_already_compact_partitions(
    spark, corner_export, target
):
    lines_df = open_tables(spark, corner_export)["order_item"]
    warehouse = Warehouse(spark, target)
    with warehouse.change() as transaction:
        write_partitioned_table(transaction, LINE, lines_df.where("order_item_id <= 5"))
        for id_predicate in ("= 6", "IN (7, 9)", "IN (8, 10)"):
            append_facts(
                transaction, LINE, lines_df.where(f"order_item_id {id_predicate}")
            )
    with killed_at_publish():
        layout.compact_order_partitions(spark, target)
    result_df = layout.compact_order_partitions(spark, target)
    assert collect_sorted_strings(result_df.drop("amount", "bytes_after")) == [
        "order_item_2025_01 2 1 1",
        "order_item_2025_02 2 1 1",
        "order_item_2025_03 4 4 1",
        "order_item_default 2 2 1",
    ]

    compacted = Warehouse(spark, target)
    assert collect_sorted_strings(compacted["order_item"]) == collect_sorted_strings(
        warehouse["order_item"]
    )
    assert (
        len(
            set(compacted["order_item"].inputFiles())
            & set(warehouse["order_item"].inputFiles())
        )
        == 2
    )
    layout.compact_order_partitions(spark, target)
    assert Warehouse(spark, target).manifest == compacted.manifest


def test_clustering_preserves_totals_and_writes_non_overlapping_files(
    spark, unruly_export
):
    stats_by_table = {
        row[0]: row[1:]
        for row in layout.cluster_tables_for_lookup(spark, unruly_export).collect()
    }
    for table, key, amount_col in [
        ("order_item", "product_id", "subtotal"),
        ("shop_order", "(status, order_date)", "total_amount"),
        ("product", "product_id", "price"),
    ]:
        [totals] = fetch(
            unruly_export,
            f"SELECT count(*), count(DISTINCT {key}), sum({amount_col}) FROM {table}",
        )
        assert stats_by_table[table] == (*totals, 4, 0)


def test_clustering_respects_sort_directions(spark, unruly_export, target):
    sort_keys = {"shop_order": ["status", "total_amount desc"]}
    [stats] = layout.cluster_tables_for_lookup(
        spark, unruly_export, target, keys=sort_keys, rows_per_file=50
    ).collect()
    assert (stats.file_count, stats.overlapping_files) == (12, 0)
    files = sorted(
        urlparse(file).path
        for file in Warehouse(spark, target)["shop_order"].inputFiles()
    )
    stored_keys = [
        (row["status"], -row["total_amount"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(stored_keys) == 600 and all(
        previous <= current for previous, current in pairwise(stored_keys)
    )


@pytest.mark.parametrize("descending", [False, True])
def test_counts_overlapping_file_pairs(spark, descending):
    rng = Random(6)
    file_keys = [
        [rng.randrange(6) for _ in range(rng.randint(1, 3))] for _ in range(25)
    ]
    rows = [
        (str(file_index), key)
        for file_index, keys in enumerate(file_keys)
        for key in keys
    ]
    df = spark.createDataFrame(rows, "file string, key int")
    expected = sum(
        min(a) < max(b) and min(b) < max(a) for a, b in combinations(file_keys, 2)
    )
    assert text(count_overlapping_files(df, [SortKey("key", descending)])) == [
        f"25 {expected}"
    ]


def test_superseded_folders_lists_only_unreferenced_folders(
    spark, corner_export, target
):
    layout.migrate_to_monthly_partitions(spark, corner_export, target)
    assert layout.superseded_folders(spark, target).isEmpty()
    migrated = Warehouse(spark, target)
    fact_tables = ["order_item", "shop_order"]
    layout.split_default_partition(spark, corner_export, target)
    old_default_paths = [
        migrated.path(table, *migrated.partition_folders(table)[None])
        for table in fact_tables
    ]
    assert (
        collect_sorted_strings(layout.superseded_folders(spark, target))
        == old_default_paths
    )


def test_tuned_lookups_skip_most_rows_and_preserve_results(spark, large_export, target):
    summary_before = text(
        layout.migrate_to_monthly_partitions(spark, large_export, target)
    )
    lookups = {
        row.lookup: row
        for row in layout.tune_partitioned_warehouse(
            spark, large_export, target
        ).collect()
    }
    warehouse = Warehouse(spark, target)
    assert text(partition_summary(warehouse)) == summary_before
    for name, amount_col in [
        ("items_by_product", "subtotal"),
        ("highest_value_order", "total_amount"),
    ]:
        summary_sql = f"SELECT count(*), coalesce(sum({amount_col}), 0), min(order_id) FROM ({load_sql_definition(name)})"
        assert [lookups[name][1:4]] == fetch(large_export, summary_sql)
    assert (
        all(row.row_count <= row.rows_read for row in lookups.values())
        and len(lookups) == 4
    )
    assert lookups["items_by_product"].rows_read < warehouse["order_item"].count() / 4
    assert (
        lookups["highest_value_order"].rows_read < warehouse["shop_order"].count() / 4
    )
    assert (
        "(total_amount"
        in get_query_plan(reports.highest_value_order(spark, target)).partition(
            "PushedFilters"
        )[2]
    )
    assert warehouse["column_statistic"].count() == 6 + 8 + 11


def test_highest_value_order_is_correct_after_upsert_makes_statistics_stale(
    spark, export, target
):
    shop = make_small_shop()
    source = export(
        **shop,
        order_feed=[{**shop["shop_order"][n], "total_amount": 1} for n in (2, 4)],
    )
    layout.tune_partitioned_warehouse(spark, source, target)
    assert [
        row.order_id
        for row in reports.highest_value_order(spark, target, count=3).collect()
    ] == [3, 5, 2]
    loading.upsert_orders(spark, source, target)
    assert reports.highest_value_order(spark, target).first().order_id == 2
