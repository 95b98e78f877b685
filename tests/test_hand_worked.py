"""Test jobs against hand-calculated results for boundary values, ties and half-cent rounding."""

from datetime import datetime

import pytest

from orderloom import analytics, learning, quality, reports
from tests.support.checks import collect_sorted_strings
from tests.support.shop import make_small_shop, rows_to_dicts


@pytest.fixture
def shop_with(export):
    """Export the small shop with its sales replaced by paid one-line orders: (date, customer, product, units, amount)."""

    def write_export(*sales, **tables):
        lines = rows_to_dicts(
            "order_date customer_id product_id quantity subtotal", *sales
        )
        lines = [
            {**line, "order_id": n, "total_amount": line["subtotal"]}
            for n, line in enumerate(lines, 1)
        ]
        return export(
            **{**make_small_shop(), "shop_order": lines, "order_item": lines, **tables}
        )

    return write_export


@pytest.fixture
def status_export(export):
    changes = [
        (5, 1, "11:00:01.9", "PAID"),
        (3, 1, "11:00:00", "PAID"),
        (3, 1, "11:00:00", "PAID"),
        (2, 1, "11:00:00", "PLACED"),
        (4, 1, "11:00:00", "SHIPPED"),
        (9, 1, "10:00:00", "PLACED"),
        (6, 2, "10:00:00", "PLACED"),
        (7, 2, "10:00:05", " "),
        (8, 2, "10:00:10", "PAID"),
        (10, None, "10:00:00", None),
        (10, None, "10:00:00", None),
    ]
    feed_rows = [
        (feed_id, order_id, f"2025-06-10 {time}", status)
        for feed_id, order_id, time, status in changes
    ]
    return export(
        **make_small_shop(),
        order_feed=rows_to_dicts("feed_id order_id changed_at status", *feed_rows),
    )


def test_revenue_cube_counts_distinct_orders_per_cell(spark, corner_export):
    assert {
        "None None None None 3 13 202.03",
        "None 1 None None 2 8 80.00",
        "None 2 None None 3 4 115.03",
        "None None 1 6 2 7 55.03",
        "2025-02-01 None 1 None 1 6 50.02",
        "2025-01-01 2 1 6 1 1 5.01",
    } <= set(collect_sorted_strings(reports.revenue_cube(spark, corner_export)))


def test_category_tree_counts_order_spanning_parent_and_child_once(
    spark, corner_export
):
    rows = collect_sorted_strings(reports.category_tree_revenue(spark, corner_export))
    assert rows == ["1 Sample None 140.00 202.03 3", "6 Sample 1 62.03 62.03 3"]


def test_snapshot_includes_only_rows_created_before_capture_time(spark, export):
    shop = make_small_shop()
    shop["order_item"][1]["created_at"] = "2025-02-01"
    capture_times = [datetime(2025, 2, 1), datetime(2025, 2, 2)]
    assert collect_sorted_strings(
        reports.snapshot_history(spark, export(**shop), capture_times=capture_times)
    ) == [
        "2025-02-01 00:00:00 2025-01-01 1 4 40.00 None",
        "2025-02-02 00:00:00 2025-01-01 1 5 45.01 5.01",
        "2025-02-02 00:00:00 2025-02-01 1 6 50.02 None",
    ]


def test_min_max_use_column_type_and_blanks_are_not_null(spark, status_export):
    assert {
        "shop_order total_amount 5 0 4 20.00 107.00",
        "order_feed status 11 2 4   SHIPPED",
        "order_feed changed_at 11 0 5 2025-06-10 10:00:00.000000 2025-06-10 11:00:01.900000",
    } <= set(
        collect_sorted_strings(
            quality.column_statistics(
                spark, status_export, table_names=["shop_order", "order_feed"]
            )
        )
    )
    violations_df = quality.not_null_violations(spark, status_export).where(
        "violations > 0"
    )
    assert collect_sorted_strings(violations_df) == [
        "order_feed.order_id 2",
        "order_feed.status 2",
    ]


def test_best_promotion_rounds_and_caps_discount_and_breaks_ties_by_id(
    spark, shop_with
):
    promotions = rows_to_dicts(
        "discount_type discount_value start_date end_date",
        ("percentage", "5", "2025-03-01", "2025-03-10"),
        ("fixed_amount", "0.51", "2025-03-10", "2025-03-10"),
        ("fixed_amount", "99", "2025-03-11", "2025-03-11"),
    )
    sales = [
        (day, 1, 1, 1, "10.10")
        for day in ("2025-03-10 23:59:59", "2025-03-11", "2025-03-12")
    ]
    source = shop_with(
        *sales,
        promotion=promotions,
        promotion_product=[{"promotion_id": n} for n in (1, 2, 2, 3)],
    )
    assert collect_sorted_strings(analytics.best_promotion_per_line(spark, source)) == [
        "1 2 1 0.51 9.59",
        "2 1 3 10.10 0.00",
    ]


def test_uplift_compares_equal_length_full_day_windows(spark, shop_with):
    units = {
        "2025-03-07 23:59:59": 50,
        "2025-03-08": 3,
        "2025-03-11 23:59:59": 5,
        "2025-03-12": 50,
    }
    tables = {
        "promotion": [{"start_date": "2025-03-10", "end_date": "2025-03-11"}],
        "promotion_product": [{}, {}],
    }
    source = shop_with(
        *[(day, 1, 1, quantity, quantity) for day, quantity in units.items()], **tables
    )
    assert collect_sorted_strings(analytics.promotion_sales_uplift(spark, source)) == [
        "1 1 5 5.00 3 3.00 66.67"
    ]


def test_customer_value_scores_preserve_ties_and_exclude_june_orders(
    spark, corner_export
):
    rows = collect_sorted_strings(analytics.customer_value_scores(spark, corner_export))
    assert rows == ["1 121 1 45.01 1 1 1", "2 120 1 50.02 3 1 3"]


def test_retention_counts_calendar_months(spark, shop_with):
    orders = [
        *(("2025-01-31 23:59:59", customer) for customer in (1, 2, 3)),
        *(("2025-02-01", n) for n in (1, 1, 2)),
    ]
    rows = collect_sorted_strings(
        analytics.customer_cohort_retention(
            spark, shop_with(*[(*order, 1, 1, 1) for order in orders])
        )
    )
    assert rows == ["2025-01-01 0 3 3 3.00 100.00", "2025-01-01 1 3 2 3.00 66.67"]


def test_status_history_is_ordered_by_change_time_then_feed_id(spark, status_export):
    history = collect_sorted_strings(
        analytics.order_status_history(spark, status_export).where("order_id = 1")
    )
    assert [row.replace("2025-06-10 ", "") for row in history] == [
        "1 1 PLACED 10:00:00 11:00:00 False",
        "1 2 PAID 11:00:00 11:00:00 False",
        "1 3 SHIPPED 11:00:00 11:00:01.900000 False",
        "1 4 PAID 11:00:01.900000 None True",
    ]
    transitions = collect_sorted_strings(
        analytics.status_transition_times(spark, status_export)
    )
    assert transitions == [
        "PAID SHIPPED 1 1 0 0 0",
        "PLACED PAID 2 2 10 3600 3600",
        "SHIPPED PAID 1 1 1 1 1",
    ]


def test_abc_classes_change_at_exact_cumulative_revenue_thresholds(spark, shop_with):
    source = shop_with(
        *[
            ("2025-03-01", 1, product, 1, amount)
            for product, amount in enumerate([5, 40, 40, 15], 1)
        ]
    )
    assert collect_sorted_strings(
        analytics.product_revenue_concentration(spark, source)
    ) == [
        "1 5.00 4 100.00 C",
        "2 40.00 1 40.00 A",
        "3 40.00 2 80.00 A",
        "4 15.00 3 95.00 B",
    ]


def test_stock_cover_uses_30_full_days_and_rounds_half_up(spark, shop_with):
    units = {
        "2025-05-01 23:59:59": 5,
        "2025-05-02": 7,
        "2025-05-31 23:59:59": 9,
        "2025-06-01": 100,
    }
    rows = collect_sorted_strings(
        analytics.product_stock_cover(
            spark, shop_with(*[(day, 1, 1, n, n) for day, n in units.items()])
        )
    )
    assert rows[:2] == ["1 1 1 16 1.88 2025-05-31 23:59:59", "2 1 1 0 None None"]


def test_growth_is_null_after_zero_revenue_month_and_ties_share_rank(
    spark, corner_export
):
    rows = collect_sorted_strings(analytics.seller_monthly_growth(spark, corner_export))
    assert len(rows) == 10 and rows[5:9] == [
        "2 2025-01-01 5.01 None 5.01 2",
        "2 2025-02-01 10.02 100.00 15.03 2",
        "2 2025-03-01 0.00 -100.00 15.03 1",
        "2 2025-04-01 0.00 None 15.03 1",
    ]


def test_rolling_windows_exclude_sales_after_7_and_28_days(spark, corner_export):
    rows = collect_sorted_strings(
        analytics.seller_rolling_revenue(spark, corner_export)
    )
    assert len(rows) == 3 * 151 and {
        "1 2025-02-01 40.00 80.00 2",
        "1 2025-02-06 0.00 80.00 2",
        "1 2025-02-07 0.00 40.00 2",
        "1 2025-02-27 0.00 0.00 2",
        "1 2025-02-28 0.00 0.00 1",
        "1 2025-03-01 0.00 0.00 0",
    } <= set(rows)


def test_cancelled_order_counts_for_each_of_its_sellers(spark, corner_export):
    assert collect_sorted_strings(
        analytics.seller_cancel_return_rates(spark, corner_export)
    ) == [
        "1 3 100.00 80.00 20.00 0.00 0.00 0.00 0.00",
        "2 4 215.03 115.03 0.00 100.00 0.00 25.00 0.00",
        "3 2 14.00 7.00 0.00 7.00 0.00 50.00 0.00",
    ]


def test_elasticity_is_minus_two_when_doubling_price_quarters_daily_units(
    spark, shop_with
):
    repriced_sales = [
        ("2025-01-31", 1, 1, 4 * 31, 1240),
        ("2025-02-01", 1, 1, 28, 560),
        ("2025-06-01", 1, 1, 9, 1),
    ]
    fixed_price_sales = [("2025-01-05", 1, 4, 1, 3), ("2025-02-05", 1, 4, 9, 27)]
    rows = learning.estimate_price_elasticity(
        spark, shop_with(*repriced_sales, *fixed_price_sales)
    ).collect()
    assert rows == [(1, 1, 2, pytest.approx(-2))]
