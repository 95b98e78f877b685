from datetime import date

import pytest

from orderloom import layout, loading, quality
from orderloom.errors import ResetRefused
from orderloom.loading.reload import reload_facts
from orderloom.sources.tables import open_tables
from orderloom.sources.warehouse import Warehouse
from tests.support.checks import (
    assert_matches_reference_query,
    collect_sorted_strings,
    killed_at_publish,
    text,
)
from tests.support.shop import (
    make_small_shop,
    customer_payload,
    product_payload,
    rows_to_dicts,
)


def read_all_tables(spark, target):
    return {
        name: collect_sorted_strings(df)
        for name, df in Warehouse(spark, target).items()
    }


@pytest.mark.parametrize(
    "job, last_publication",
    [
        (loading.quarantine_order_feed, 1),
        (loading.upsert_orders, 2),
        (loading.append_order_items, 2),
        (loading.upsert_product_catalog, 1),
        (loading.register_customers, 2),
    ],
)
def test_feed_load_recovers_from_failure_and_is_idempotent(
    spark, unruly_export, target, job, last_publication
):
    with killed_at_publish(last_publication):
        job(spark, unruly_export, target)
    job(spark, unruly_export, target)
    loaded = read_all_tables(spark, target)
    assert_matches_reference_query(
        job(spark, unruly_export, target), job.__name__, unruly_export
    )
    assert read_all_tables(spark, target) == loaded


def test_upsert_rewrites_only_affected_partitions_and_ignores_stale_messages(
    spark, export, target
):
    def upsert(*messages):
        merged = loading.upsert_orders(
            spark, export(**make_small_shop(), order_feed=list(messages)), target
        )
        folders = Warehouse(spark, target).partition_folders("shop_order")
        return collect_sorted_strings(merged.select("order_id", "order_month")), folders

    _, initial_folders = upsert()
    moved = {
        "feed_id": 1,
        "order_id": 1,
        "order_date": "2025-04-02",
        "changed_at": "2025-06-09",
    }
    unchanged = {"feed_id": 2, **make_small_shop()["shop_order"][1]}
    rows, folders = upsert(moved, unchanged)
    assert rows == [
        "1 2025-04-01",
        "2 2025-02-01",
        "3 2025-03-01",
        "4 2025-03-01",
        "5 None",
    ]
    rewritten = {
        month
        for month in {*initial_folders, *folders}
        if initial_folders.get(month) != folders.get(month)
    }
    assert rewritten == {date(2025, 1, 1), date(2025, 4, 1)}
    assert upsert({"feed_id": 3, "order_id": 1, "changed_at": "2025-06-08"}) == (
        rows,
        folders,
    )


def test_append_assigns_unused_ids_and_keeps_order_totals_consistent(
    spark, corner_export, export, target
):
    def append(*messages):
        order_key = {"order_id": 2, "order_date": "2025-02-01"}
        feed = [
            {**order_key, **message}
            for message in rows_to_dicts("feed_id order_item_id quantity", *messages)
        ]
        return text(
            loading.append_order_items(
                spark, export(**make_small_shop(), order_item_feed=feed), target
            )
        )

    layout.migrate_to_monthly_partitions(spark, corner_export, target)
    assert append(
        (1, None, 1), (2, 50, 0), (3, 50, 1), (4, 50, 1), (5, 7, 1), (6, 90, 0)
    ) == ["2 2 4 52.02"]
    assert append((1, None, 1), (7, None, 1)) == ["2 3 5 53.02"]

    warehouse = Warehouse(spark, target)
    assert collect_sorted_strings(
        warehouse["order_item"].where("order_item_id > 10").select("order_item_id")
    ) == ["50", "91", "92"]
    reasons = collect_sorted_strings(
        warehouse["order_item_feed_quarantine"].select("feed_id", "reject_reason")
    )
    assert reasons == [
        "2 quantity,subtotal",
        "4 order_item_id",
        "5 order_item_id",
        "6 quantity,subtotal",
    ]
    assert quality.mismatched_order_totals(spark, target).isEmpty()


def test_registration_continues_id_sequence_and_deduplicates_emails_across_feeds(
    spark, export, target
):
    def register(emails):
        feed = [
            {
                "feed_id": feed_id,
                "target_table": "customer",
                "payload": customer_payload(f"{name}@shop.example"),
            }
            for feed_id, name in emails.items()
        ]
        return loading.register_customers(spark, export(dimension_feed=feed), target)

    register({5: "a", 6: "A"})
    outcomes = register({1: "a", 2: "b"}).select("feed_id", "outcome", "customer_id")
    assert collect_sorted_strings(outcomes) == [
        "1 duplicate None",
        "2 inserted 3",
        "5 inserted 1",
        "6 inserted 2",
    ]
    assert Warehouse(spark, target)["shop_customer"].count() == 3


def test_product_upsert_keeps_latest_version_across_feeds(spark, export, target):
    for feed_id, day, price in [(1, "10", "20"), (2, "12", "30"), (3, "11", "40")]:
        message = {
            "feed_id": feed_id,
            "received_at": f"2025-06-{day}",
            "payload": product_payload(price=price),
        }
        source = export(
            **make_small_shop(), dimension_feed=[{**message, "target_table": "product"}]
        )
        catalog = loading.upsert_product_catalog(spark, source, target)
    assert text(catalog.where("product_id = 1").select("price", "outcome")) == [
        "30.00 replaced"
    ]


def test_dimension_load_allows_append_but_rejects_reset_when_facts_exist(
    spark, corner_export, export, target
):
    assert collect_sorted_strings(
        loading.load_fact_tables(spark, corner_export, target)
    ) == ["order_item 10 0", "shop_order 5 0"]
    initial_manifest = Warehouse(spark, target).manifest
    with pytest.raises(ResetRefused):
        loading.load_dimension_tables(spark, corner_export, target)
    assert Warehouse(spark, target).manifest == initial_manifest

    emails = [
        (2, "new@shop.example"),
        (3, "shopper1@shop.example"),
        (4, "new@shop.example"),
    ]
    incremental_source = export(
        shop_customer=rows_to_dicts("customer_id email", *emails),
        product=[{"product_id": 6}],
    )
    counts = collect_sorted_strings(
        loading.load_dimension_tables(spark, incremental_source, target, reset=False)
    )
    assert {"shop_customer 3 2", "product 6 0"} <= set(counts)
    rejects = Warehouse(spark, target)["shop_customer_rejected"].select(
        "customer_id", "reject_reason"
    )
    assert collect_sorted_strings(rejects) == ["2 pk_shop_customer", "3 uq_email"]


def test_reload_truncates_target_commits_batches_atomically_and_resumes(
    spark, corner_export, unruly_export, target
):
    with killed_at_publish(3):
        reload_facts(
            Warehouse(spark, target), open_tables(spark, corner_export), batch_size=2
        )
    assert text(quality.validate_warehouse(spark, target)) == ["2 4 2 2 2.00 0 0 0"]
    first_batch_files = set(Warehouse(spark, target)["order_item"].inputFiles())

    loading.reload_facts_in_batches(spark, corner_export, target, batch_size=4)
    assert text(quality.validate_warehouse(spark, target)) == ["5 10 2 2 2.00 0 0 2"]
    assert first_batch_files < set(Warehouse(spark, target)["order_item"].inputFiles())

    reloaded = loading.reload_facts_in_batches(spark, unruly_export, target)
    assert_matches_reference_query(reloaded, "reload_facts_in_batches", unruly_export)


def test_feeds_can_reference_rows_loaded_by_earlier_feeds(
    spark, corner_export, export, target
):
    loading.load_fact_tables(spark, corner_export, target)
    feeds = export(
        dimension_feed=[
            {
                "target_table": "customer",
                "payload": customer_payload("new@shop.example"),
            },
            {"target_table": "product", "product_id": 6, "payload": product_payload()},
        ],
        order_feed=[{"order_id": 6, "customer_id": 3, "total_amount": 0}],
        order_item_feed=[{"order_item_id": None, "order_id": 6, "product_id": 6}],
    )
    loading.register_customers(spark, feeds, target)
    loading.upsert_product_catalog(spark, feeds, target)
    loading.upsert_orders(spark, feeds, target)
    loading.append_order_items(spark, feeds, target)
    assert text(quality.validate_warehouse(spark, target)) == ["6 11 1 2 1.83 0 0 3"]
    assert Warehouse(spark, target).notes == {
        "next order_id": 7,
        "next order_item_id": 12,
    }
