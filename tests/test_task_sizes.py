"""Steps that buffer rows in memory scale to larger inputs with more tasks rather than larger tasks."""

import re
from collections import Counter
from datetime import date

import pytest

from orderloom import analytics, reports
from orderloom.layout.clustering import SortKey, count_overlapping_files
from orderloom.operators import tasks
from tests.support.checks import assert_matches_reference_query, get_query_plan, text

REQUIRED_TASKS = 40


@pytest.fixture
def many_lines(monkeypatch, export, unruly_tables) -> str:
    """Export ``unruly_tables`` without items of large orders, and size tasks so the rest need ``REQUIRED_TASKS``."""
    items_per_order = Counter(item["order_id"] for item in unruly_tables["order_item"])
    order_items = [
        item
        for item in unruly_tables["order_item"]
        if items_per_order[item["order_id"]] <= 10
    ]
    monkeypatch.setattr(tasks, "HELD_ROWS_PER_TASK", len(order_items) // REQUIRED_TASKS)
    return export(**{**unruly_tables, "order_item": order_items})


def count_non_coalescible_partitions(df, partition_key: str) -> int:
    """Return the partition count of the shuffle on ``partition_key`` that AQE cannot coalesce, or 0 if none exists."""
    match = re.search(
        rf"hashpartitioning\({partition_key}#.*, (\d+)\), REPARTITION_BY_NUM",
        get_query_plan(df),
    )
    return int(match[1]) if match else 0


@pytest.mark.parametrize(
    "job, key",
    [
        (reports.revenue_cube, "order_id"),
        (analytics.best_promotion_per_line, "order_item_id"),
        (analytics.seller_cancel_return_rates, "order_id"),
        (reports.category_tree_revenue, "order_id"),
    ],
)
def test_task_count_scales_with_order_item_count(spark, many_lines, job, key):
    result_df = job(spark, many_lines)
    assert_matches_reference_query(result_df, job.__name__, many_lines)
    assert count_non_coalescible_partitions(result_df, key) >= REQUIRED_TASKS


def test_oversized_order_is_not_forced_into_single_task(spark, export, monkeypatch):
    monkeypatch.setattr(tasks, "HELD_ROWS_PER_TASK", 200)
    source = export(product=[{}], shop_order=[{}], order_item=[{}] * 600)
    result_df = reports.revenue_cube(spark, source)
    assert_matches_reference_query(result_df, "revenue_cube", source)
    assert count_non_coalescible_partitions(result_df, "order_id") == 0


def test_order_items_join_promotions_without_sorting_by_product(
    spread_spark, unruly_export
):
    assert "Sort [product_id" not in get_query_plan(
        analytics.best_promotion_per_line(spread_spark, unruly_export)
    )


def test_report_task_count_scales_with_order_items_in_date_range(spark, many_lines):
    report_df = reports.seller_performance_report(
        spark, many_lines, from_date=date(1900, 1, 1), to_date=date.max
    )
    assert count_non_coalescible_partitions(report_df, "order_id") >= REQUIRED_TASKS


@pytest.mark.parametrize("descending", [False, True])
def test_file_key_ranges_are_computed_without_sorting_rows(spark, descending):
    # The null key widens the third file's key range so that it overlaps the first two.
    file_keys_df = spark.range(400).selectExpr(
        "id div 100 AS file", "'PAID' AS status", "nullif(id, 250) AS day"
    )
    overlaps_df = count_overlapping_files(
        file_keys_df, [SortKey("status"), SortKey("day", descending)]
    )
    plan_operators = " ".join(
        re.findall(r"\b(Sort|HashAggregate|Range)\b", get_query_plan(overlaps_df))
    )
    assert (
        "HashAggregate Range" in plan_operators and "Sort Range" not in plan_operators
    )
    assert text(overlaps_df) == ["4 2"]
