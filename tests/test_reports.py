from datetime import date, datetime

import pytest

from orderloom import reports
from orderloom.errors import SnapshotExistsError
from orderloom.reports.refresh import MONTHLY_REVENUE
from orderloom.reports.sql_functions import call_report, register_report_functions
from orderloom.sources.warehouse import Warehouse
from tests.support.checks import collect_sorted_strings, text
from tests.support.shop import make_small_shop, rows_to_dicts

REPORT_DATE_RANGE = {"from_date": date(2025, 1, 1), "to_date": date(2025, 5, 31)}
TIED_TOP_RANK_ROWS = ["1 1 4 40.00 1", "1 2 4 40.00 1"]


@pytest.mark.parametrize(
    "job, options, expected",
    [
        (
            reports.revenue_per_month,
            {},
            ["2025-01-01 45.01", "2025-02-01 50.02", "2025-06-01 107.00"],
        ),
        (
            reports.orders_by_seller_and_date,
            {},
            ["4 2 2025-03-31 23:59:59 PLACED 20.00"],
        ),
        (
            reports.orders_by_seller_and_date,
            {"seller_id": 3},
            ["3 1 2025-03-01 00:00:00 CANCELLED 107.00"],
        ),
        (reports.orders_by_seller_and_date, {"seller_id": 0}, []),
        (reports.highest_value_order, {}, ["3 1 2025-03-01 00:00:00 CANCELLED 107.00"]),
        (reports.top_products_by_quantity, {"count": 4}, ["1 5", "2 5", "3 3", "4 2"]),
        (
            reports.seller_sales_in_period,
            {},
            ["2 1 1 100.00", "1 1 2 20.00", "3 1 1 7.00"],
        ),
        (
            reports.product_monthly_revenue,
            {"end": date(2025, 2, 1)},
            ["2025-01-01 1 40.00", "2025-01-01 3 5.01"],
        ),
        (
            reports.products_sold_per_seller,
            {},
            ["2 2 5 215.03", "1 2 10 100.00", "3 1 2 14.00"],
        ),
        (
            reports.monthly_revenue_report,
            {},
            ["2025-01-01 1 5 45.01", "2025-02-01 1 6 50.02"],
        ),
        (reports.monthly_revenue_report, {"category_id": 1}, ["2025-01-01 1 4 40.00"]),
        (
            reports.monthly_revenue_report,
            {"customer_id": 2, "seller_id": 2},
            ["2025-02-01 1 2 10.02"],
        ),
        (reports.monthly_revenue_report, {"from_date": None}, []),
        (
            reports.daily_revenue_report,
            {"to_date": date.max},
            ["2025-06-01 1 2 107.00"],
        ),
        (
            reports.daily_revenue_report,
            dict.fromkeys(REPORT_DATE_RANGE, date(2025, 1, 31)),
            ["2025-01-31 1 5 45.01"],
        ),
        (
            reports.seller_performance_report,
            {},
            ["1 2 2 2 8 80.00 40.00", "2 2 2 2 3 15.03 7.52"],
        ),
        (reports.top_products_per_brand, {"top_n": 0}, TIED_TOP_RANK_ROWS),
        (reports.top_products_per_brand, {"top_n": None}, TIED_TOP_RANK_ROWS),
        (
            reports.top_products_per_brand,
            {"top_n": 2},
            [*TIED_TOP_RANK_ROWS, "1 3 3 15.03 2"],
        ),
        (
            reports.order_status_summary,
            {"customer_id": 1},
            ["CANCELLED 1 107.00 50.00", "PAID 1 45.01 50.00"],
        ),
    ],
)
def test_reports_return_expected_rows_in_order(
    spark, corner_export, job, options, expected
):
    assert text(job(spark, corner_export, **options)) == expected


def test_items_by_product_filters_on_product_id(spark, corner_export):
    lines = reports.items_by_product(
        spark, corner_export, product_id=3, all_columns=True
    )
    assert collect_sorted_strings(lines.select("order_item_id", "product_id")) == [
        "2 3",
        "4 3",
    ]


@pytest.mark.parametrize(
    "report, arguments",
    [
        ("monthly_revenue_report", {}),
        ("monthly_revenue_report", {"seller_id": 0, "customer_id": -3}),
        ("monthly_revenue_report", {"to_date": None}),
        (
            "daily_revenue_report",
            {**REPORT_DATE_RANGE, "seller_id": -3, "brand_id": -3, "category_id": 1},
        ),
        ("seller_performance_report", REPORT_DATE_RANGE),
        ("seller_performance_report", {**REPORT_DATE_RANGE, "seller_id": 2**40}),
        ("top_products_per_brand", REPORT_DATE_RANGE),
        ("top_products_per_brand", {**REPORT_DATE_RANGE, "brand_id": 0, "top_n": None}),
        ("top_products_per_brand", {**REPORT_DATE_RANGE, "top_n": -1}),
        ("order_status_summary", REPORT_DATE_RANGE),
        ("order_status_summary", {**REPORT_DATE_RANGE, "customer_id": -3}),
    ],
)
def test_sql_functions_match_python_reports(spark, unruly_export, report, arguments):
    register_report_functions(spark, unruly_export)
    sql_result = call_report(spark, report, **arguments)
    python_result = getattr(reports, report)(spark, unruly_export, **arguments)
    assert sql_result.dtypes == python_result.dtypes
    assert text(sql_result) == text(python_result)


def test_snapshot_defaults_to_same_current_timestamp_for_all_rows(
    spark, corner_export, target
):
    started_at = datetime.now()
    january, february = reports.take_revenue_snapshot(
        spark, corner_export, target
    ).collect()
    assert started_at <= january.snapshot_at == february.snapshot_at <= datetime.now()
    with pytest.raises(SnapshotExistsError):
        reports.take_revenue_snapshot(
            spark, corner_export, target, snapshot_at=january.snapshot_at
        )

    reports.take_revenue_snapshot(
        spark, corner_export, target, to_date=date(2025, 1, 31)
    )
    snapshots = reports.read_snapshots(spark, target).select(
        "month_start", "revenue_change"
    )
    assert text(snapshots) == ["2025-01-01 0.00", "2025-01-01 None", "2025-02-01 None"]


def test_refresh_rewrites_only_restated_months_and_ignores_stale_messages(
    spark, export, target
):
    def refresh(*messages):
        feed = rows_to_dicts("feed_id order_id status changed_at", *messages)
        rows = collect_sorted_strings(
            reports.refresh_monthly_revenue(
                spark, export(**make_small_shop(), order_feed=feed), target
            )
        )
        return rows, Warehouse(spark, target).partition_folders(MONTHLY_REVENUE)

    _, initial_folders = refresh()
    updates = [
        (5, 1, "RETURNED", "2025-06-09"),
        (6, 4, "PAID", "2025-06-09"),
        (7, 99, "PAID", "2025-06-09"),
    ]
    rows, folders = refresh(*updates)
    assert rows == [
        "2025-01-01 0 0 0.00 45.01",
        "2025-02-01 1 6 50.02 50.02",
        "2025-03-01 1 2 20.00 0.00",
        "2025-06-01 1 2 107.00 107.00",
    ]
    assert [
        month.month
        for month in sorted(folders)
        if folders[month] == initial_folders.get(month)
    ] == [2, 6]
    assert refresh(*updates, (8, 1, "SHIPPED", "2025-06-08")) == (rows, folders)


def test_republishing_mart_overwrites_all_partitions(
    spark, corner_export, export, target
):
    assert reports.order_line_mart(spark, corner_export, target).count() == 10
    reduced_source = export(
        **{**make_small_shop(), "order_item": make_small_shop()["order_item"][:3]}
    )
    assert reports.order_line_mart(spark, reduced_source, target).count() == 3
    assert sorted(Warehouse(spark, target).partition_folders("order_line_mart")) == [
        date(2025, 1, 1),
        date(2025, 2, 1),
    ]
