"""Jobs run against a target with existing state: interrupted loads, resets, and out-of-order feed deliveries."""

from datetime import date

import pytest

from orderloom import layout, loading, plans, quality, reports, synthetic
from orderloom.errors import InputNotReadyError, ResetRefused
from orderloom.model.tables import DIMENSIONS, STORED_TABLES
from orderloom.session import run_concurrently
from orderloom.sources.tables import open_tables
from orderloom.sources.warehouse import Warehouse
from tests.support.checks import collect_sorted_strings, killed_at_publish, text
from tests.support.shop import make_small_shop, customer_payload, product_payload

NEW_CUSTOMER = {
    "feed_id": 1,
    "target_table": "customer",
    "payload": customer_payload("new@shop.example"),
}
NEW_PRODUCT = {
    "feed_id": 2,
    "target_table": "product",
    "product_id": 6,
    "payload": product_payload(),
}
NEW_ORDER = {"order_id": 6, "customer_id": 3, "total_amount": 0}
NEW_ORDER_ITEM = {"order_item_id": None, "order_id": 6, "product_id": 6}


def get_order_ids(spark, target):
    return sorted(
        row.order_id for row in Warehouse(spark, target)["shop_order"].collect()
    )


def test_interrupted_reload_restarts_when_source_changes(
    spark, corner_export, export, target
):
    loading.reload_facts_in_batches(
        spark, corner_export, target, batch_size=2, max_batches=1
    )
    assert get_order_ids(spark, target) == [1, 2]
    loading.reload_facts_in_batches(
        spark, export(shop_order=[{"order_id": 101}, {"order_id": 102}]), target
    )
    assert get_order_ids(spark, target) == [101, 102]


def test_in_place_reload_resumes_and_preserves_partitions(spark, corner_export, target):
    initial_summary = text(
        layout.migrate_to_monthly_partitions(
            spark, corner_export, target, months=[date(2025, 3, 1)]
        )
    )
    loading.reload_facts_in_batches(spark, target, target, batch_size=2, max_batches=1)
    with pytest.raises(InputNotReadyError):
        partially_loaded_tables = {
            **open_tables(spark, corner_export),
            **Warehouse(spark, target),
        }
        synthetic.generate_order_facts(spark, partially_loaded_tables, target)
    loading.reload_facts_in_batches(spark, target + "/", target)
    assert (
        text(layout.monthly.partition_summary(Warehouse(spark, target)))
        == initial_summary
    )
    assert set(Warehouse(spark, target)) == {"shop_order", "order_item"}


def test_in_place_generation_resumes_with_original_order_count(
    spark, corner_export, target
):
    plans.refill_warehouse(spark, corner_export, target)
    synthetic.generate_order_facts(spark, target, target, batch_size=3, max_batches=1)
    synthetic.generate_order_facts(spark, target, target)
    assert get_order_ids(spark, target) == [1, 2, 3, 4, 5]


def test_feed_is_reapplied_after_each_type_of_fact_reset(spark, export, tmp_path):
    order = {**NEW_ORDER, "customer_id": 1}
    order_item = {**NEW_ORDER_ITEM, "product_id": 1}
    source = export(
        **make_small_shop(), order_feed=[order], order_item_feed=[order_item]
    )
    resets = {
        "load": lambda target: loading.load_fact_tables(spark, source, target),
        "reload": lambda target: loading.reload_facts_in_batches(spark, source, target),
        "migrate": lambda target: layout.migrate_to_monthly_partitions(
            spark, source, target
        ),
        "generate": lambda target: synthetic.generate_order_facts(
            spark, source, target
        ),
        "lay_out_again": lambda target: layout.migrate_to_monthly_partitions(
            spark, target, target
        ),
    }

    def replay_after_reset(reset_name):
        target = str(tmp_path / reset_name)
        for reset in (resets[reset_name], None):
            loading.upsert_orders(spark, source, target)
            append_summary_df = loading.append_order_items(spark, source, target)
            if reset:
                reset(target)
        new_items_df = Warehouse(spark, target)["order_item"].where("order_id = 6")
        return (
            get_order_ids(spark, target),
            text(append_summary_df),
            new_items_df.count(),
        )

    assert run_concurrently(spark, replay_after_reset, resets) == [
        ([1, 2, 3, 4, 5, 6], ["6 1 1 1.00"], 1)
    ] * len(resets)


@pytest.mark.parametrize(
    "reset", [loading.load_dimension_tables, synthetic.seed_dimension_tables]
)
def test_feed_is_reapplied_after_dimension_reset(spark, export, target, reset):
    source = export(**make_small_shop(), dimension_feed=[NEW_CUSTOMER, NEW_PRODUCT])
    for job in (loading.register_customers, loading.upsert_product_catalog, reset):
        job(spark, source, target)
    loading.register_customers(spark, source, target)
    loading.upsert_product_catalog(spark, source, target)
    assert {"shop_customer 3 0", "product 6 0"} <= set(
        text(loading.feed_status(spark, target))
    )


def test_early_messages_are_applied_and_update_revenue_once_parents_arrive(
    spark, export, target
):
    def apply_feeds(**feeds):
        return collect_sorted_strings(
            plans.apply_feed_delivery(
                spark, export(**make_small_shop(), **feeds), target
            )
        )

    assert apply_feeds(
        order_feed=[NEW_ORDER],
        order_item_feed=[NEW_ORDER_ITEM, {**NEW_ORDER_ITEM, "quantity": 0}],
    ) == [
        "2025-01-01 1 1 5 45.01 2 5 10",
        "2025-02-01 1 1 6 50.02 2 5 10",
        "2025-03-01 2 0 0 0.00 2 5 10",
        "2025-06-01 1 1 2 107.00 2 5 10",
    ]
    assert {"shop_order 5 1", "order_item 10 2"} <= set(
        text(loading.feed_status(spark, target))
    )
    january_folders = Warehouse(spark, target).partition_folders("monthly_revenue")[
        date(2025, 1, 1)
    ]

    order_date_update = {"feed_id": 2, "order_id": 5, "order_date": "2025-07-01"}
    second_delivery = {
        "dimension_feed": [NEW_CUSTOMER, NEW_PRODUCT],
        "order_feed": [order_date_update],
    }
    with killed_at_publish(5):
        apply_feeds(**second_delivery)
    assert apply_feeds(**second_delivery)[2:] == [
        "2025-03-01 3 1 1 1.00 3 6 11",
        "2025-07-01 1 0 0 0.00 3 6 11",
    ]
    assert {"shop_order 6 0", "order_item 11 1"} <= set(
        text(loading.feed_status(spark, target))
    )
    warehouse = Warehouse(spark, target)
    assert (
        warehouse.partition_folders("monthly_revenue")[date(2025, 1, 1)]
        == january_folders
    )
    assert "2025-06-01 0 0 0.00 107.00" in text(warehouse["monthly_revenue"])
    assert quality.mismatched_order_totals(spark, target).isEmpty()


def test_resets_preserve_only_snapshots_and_refill_requires_reset(
    spark, corner_export, target
):
    plans.build_order_warehouse(spark, corner_export, target)
    plans.apply_feed_delivery(spark, corner_export, target)
    assert collect_sorted_strings(loading.reset_facts(spark, target))[:3] == [
        "order_item 0 0",
        "product 5 0",
        "shop_customer 2 0",
    ]
    warehouse = Warehouse(spark, target)
    remaining_tables = {
        name
        for name in warehouse
        if not name.startswith(("customer_feed", "product_feed"))
    }
    assert remaining_tables == {
        "monthly_revenue_snapshot",
        *(table.name for table in STORED_TABLES),
    }
    assert warehouse.notes == {"next order_id": 1, "next order_item_id": 1}
    with pytest.raises(ResetRefused):
        plans.refill_warehouse(spark, corner_export, target)

    loading.reset_warehouse(spark, target)
    assert set(Warehouse(spark, target)) == {
        "monthly_revenue_snapshot",
        *(table.name for table in DIMENSIONS),
    }
    refill_summary_df = plans.refill_warehouse(
        spark, corner_export, target, batch_size=3
    )
    assert collect_sorted_strings(refill_summary_df) == [
        "order_item 10 0",
        "product 5 0",
        "shop_customer 2 0",
        "shop_order 5 0",
    ]


def test_duplicate_order_is_rejected_without_duplicating_its_items(
    spark, export, target
):
    shop = make_small_shop()
    order_items = [*shop["order_item"], {**shop["order_item"][0], "order_item_id": 1}]
    source = export(
        **{
            **shop,
            "shop_order": [*shop["shop_order"], shop["shop_order"][0]],
            "order_item": order_items,
        }
    )
    assert collect_sorted_strings(loading.load_fact_tables(spark, source, target)) == [
        "order_item 10 1",
        "shop_order 5 1",
    ]
    assert text(
        Warehouse(spark, target)["shop_order_rejected"].select(
            "order_id", "reject_reason"
        )
    ) == ["1 pk_order"]


def test_return_restates_revenue_even_if_already_in_export(
    spark, corner_export, export, target
):
    reports.refresh_monthly_revenue(spark, corner_export, target)
    shop = make_small_shop()
    shop["shop_order"][0]["status"] = "RETURNED"
    updated_source = export(**shop, order_feed=shop["shop_order"][:1])
    for _ in range(2):
        assert (
            collect_sorted_strings(
                reports.refresh_monthly_revenue(spark, updated_source, target)
            )[0]
            == "2025-01-01 0 0 0.00 45.01"
        )
