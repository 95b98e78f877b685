from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random
from time import monotonic, sleep

import pytest

from orderloom import streaming
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import statuses
from orderloom.streaming.runner import Pace
from orderloom.streaming.statuses import STATUS_SUMMARY_TABLE
from tests.support.checks import (
    assert_matches_reference_query,
    collect_sorted_strings,
    killed_at_publish,
)
from tests.support.shop import add_file, rows_to_dicts

ONE_FILE_PER_BATCH = Pace(files_per_batch=1, batches_per_compaction=2)


@pytest.mark.parametrize(
    "job, streamed",
    [
        (streaming.stream_ingest_order_items, ["order_item_feed"]),
        (streaming.stream_order_status_summary, ["order_feed"]),
        (streaming.stream_daily_revenue, ["order_item"]),
        (streaming.stream_match_lines_to_orders, ["order_item_feed", "order_feed"]),
        (streaming.stream_trending_products, ["order_item_feed"]),
        (streaming.stream_unpaid_order_alerts, ["order_feed"]),
    ],
)
def test_out_of_order_batches_and_restarts_do_not_change_results(
    spark, unruly_tables, tmp_path, target, job, streamed
):
    source = str(tmp_path / "source")
    for table, rows in unruly_tables.items():
        rows = Random(8).sample(rows, len(rows))
        file_count = 3 if table in streamed else 1
        for file_index in range(file_count):
            add_file(source, table, rows[file_index::file_count])

    # The first run crashes after publishing a batch but before Spark commits it; the second, before publishing.
    with killed_at_publish(2, afterwards=True):
        job(spark, source, target, pace=ONE_FILE_PER_BATCH)
    with killed_at_publish(1):
        job(spark, source, target, pace=ONE_FILE_PER_BATCH)
    assert_matches_reference_query(
        job(spark, source, target, pace=ONE_FILE_PER_BATCH), job.__name__, source
    )


def test_unpaid_order_without_updates_triggers_alert_and_late_payment_retracts_it(
    spark, export, target
):
    source = export()

    def ingest_and_get_alerts(*message):
        add_file(
            source,
            "order_feed",
            rows_to_dicts("feed_id order_id status changed_at", message),
        )
        return collect_sorted_strings(
            streaming.stream_unpaid_order_alerts(spark, source, target).select(
                "order_id"
            )
        )

    assert ingest_and_get_alerts(1, 7, "PLACED", "2025-06-10 08:00:00") == []
    assert ingest_and_get_alerts(2, None, None, "2025-06-11 08:00:00") == ["7"]
    assert ingest_and_get_alerts(3, 7, "PAID", "2025-06-11 08:00:00") == []


def test_unmatched_item_is_joined_when_its_order_arrives_in_later_run(
    spark, export, target
):
    source = export(order_item_feed=[{"received_at": "2025-06-30 23:30:00"}])

    def run_stream_join():
        result_df = streaming.stream_match_lines_to_orders(spark, source, target)
        return (
            collect_sorted_strings(result_df.select("order_feed_id")),
            Warehouse(spark, target)["line_without_match"].count(),
        )

    assert run_stream_join() == (["None"], 1)
    arrival_times = ["2025-07-01 00:30:00", "2025-07-01 00:30:00.000001"]
    add_file(
        source,
        "order_feed",
        [
            {"status": "PLACED", "received_at": received_at}
            for received_at in arrival_times
        ],
    )
    assert run_stream_join() == (["1"], 0)


def test_product_outside_top_n_retains_accumulated_quantity(spark, export, target):
    source = export()

    def ingest_and_get_top_products(*order_items):
        add_file(
            source,
            "order_item_feed",
            rows_to_dicts("feed_id product_id quantity subtotal", *order_items),
        )
        ranking_df = streaming.stream_trending_products(spark, source, target, top_n=1)
        return collect_sorted_strings(ranking_df.select("product_id", "quantity_sold"))

    assert ingest_and_get_top_products((1, 1, 5, 5), (2, 2, 4, 4)) == ["1 5"] * 4
    assert ingest_and_get_top_products((1, 1, 5, 5), (3, 2, 2, 2)) == ["2 6"] * 4


def test_running_stream_publishes_each_file_on_arrival(spark, export, target):
    source = export(order_feed=[{"status": "PLACED"}])

    def wait_for_status(status):
        deadline = monotonic() + 120
        while collect_sorted_strings(
            Warehouse(spark, target).get(STATUS_SUMMARY_TABLE, spark.range(0))
        ) != [f"{status} 1 1.00 100.00"]:
            assert monotonic() < deadline and not future.done()
            sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_order_status_summary,
            spark,
            source,
            target,
            pace=Pace(every="1 second"),
        )
        try:
            wait_for_status("PLACED")
            add_file(source, "order_feed", [{"feed_id": 2, "status": "PAID"}])
            wait_for_status("PAID")
        finally:
            for query in spark.streams.active:
                query.stop()


def make_sale_values(month_day: str, record_id: int) -> dict:
    """Return ID and timestamp values for any fact or feed row, with all timestamps on the given day."""
    timestamps = dict.fromkeys(
        ["order_date", "received_at", "changed_at"], f"2025-{month_day} 12:00:00"
    )
    return {
        **timestamps,
        **dict.fromkeys(["feed_id", "order_id", "order_item_id"], record_id),
    }


@pytest.mark.parametrize(
    "job, streamed",
    [
        (streaming.stream_daily_revenue, "order_item"),
        (streaming.stream_trending_products, "order_item_feed"),
        (streaming.stream_unpaid_order_alerts, "order_feed"),
        (streaming.stream_match_lines_to_orders, "order_item_feed"),
    ],
)
def test_small_batch_prunes_partitions_between_its_dates(
    spark, export, target, job, streamed
):
    days = ["03-01", *(f"03-{day}" for day in range(12, 18)), "03-27", "03-02", "03-29"]
    rows = [make_sale_values(day, record_id) for record_id, day in enumerate(days)]
    source = export(product=[{}], shop_order=rows)
    add_file(source, streamed, [{**row, "status": "PLACED"} for row in rows[:-2]])
    job(spark, source, target)

    file_backups = {
        file: file.read_bytes()
        for file in Path(target).glob("*/*/*=2025-03-1?/*.parquet")
    }
    for file in file_backups:
        file.write_text("made unreadable for the test")
    add_file(source, streamed, [{**row, "status": "PLACED"} for row in rows[-2:]])
    job(spark, source, target)
    for file, original_bytes in file_backups.items():
        file.write_bytes(original_bytes)
    assert len(file_backups) >= 6
    assert_matches_reference_query(job(spark, source, target), job.__name__, source)


def test_status_summary_does_not_persist_an_orders_table(spark, export, target):
    streaming.stream_order_status_summary(
        spark,
        export(order_feed=[make_sale_values("03-01", n) for n in range(9)]),
        target,
    )
    assert list(Warehouse(spark, target)) == [STATUS_SUMMARY_TABLE]


def test_status_summary_aggregates_per_state_group_and_keeps_groups_on_restart(
    spark, export, target, monkeypatch
):
    original_shift_summary = statuses._shift_summary
    delta_counts = []

    def shift_summary_spy(txn, deltas_df):
        delta_counts.append(deltas_df.count())
        original_shift_summary(txn, deltas_df)

    def make_status_updates(first_feed_id, day, status, step):
        message = {"changed_at": f"2025-06-{day} 00:00:00", "status": status}
        offsets = range(0, 300, step)
        return [
            {
                **message,
                "feed_id": first_feed_id + n,
                "order_id": 2**60 + n,
                "total_amount": n + day,
            }
            for n in offsets
        ]

    monkeypatch.setattr(statuses, "_shift_summary", shift_summary_spy)
    source = export(order_feed=make_status_updates(1000, 11, "PAID", 1))
    streaming.stream_order_status_summary(spark, source, target, state_groups=4)
    add_file(
        source,
        "order_feed",
        make_status_updates(2000, 12, "SHIPPED", 2)
        + make_status_updates(3000, 10, "PLACED", 3),
    )
    resumed_df = streaming.stream_order_status_summary(spark, source, target)
    assert_matches_reference_query(resumed_df, "stream_order_status_summary", source)
    assert delta_counts == [4 * 6, 4 * 6]
