"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re
from collections import ChainMap
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderloom import layout, quality, reports
from orderloom.operators.partitions import filter_by_days
from orderloom.plans.layout_suite import SALES_QUERIES
from orderloom.reports.sql_functions import (
    REPORT_FUNCTIONS,
    call_report,
    register_report_functions,
)
from orderloom.sources.metastore import CatalogDatabase
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import open_tables
from orderloom.sources.warehouse import Warehouse
from tests.support.checks import assert_matches_reference_query, get_query_plan, text

MARCH_DATE_RANGE = {"from_date": date(2025, 3, 1), "to_date": date(2025, 3, 31)}


@pytest.mark.parametrize(
    "job", [*SALES_QUERIES, *(getattr(reports, name) for name in REPORT_FUNCTIONS)]
)
def test_queries_prune_columns_and_avoid_nested_loops_and_forced_broadcasts(
    spread_spark, small_export, job
):
    plan = get_query_plan(job(spread_spark, small_export))
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|created_at|product_name", plan
    )


def test_filters_are_pushed_down_to_file_scans(spark, small_export):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    register_report_functions(session, small_export)
    for report in (
        reports.top_products_per_brand(
            session, small_export, **MARCH_DATE_RANGE, brand_id=3
        ),
        call_report(session, "top_products_per_brand", **MARCH_DATE_RANGE, brand_id=3),
    ):
        plan = get_query_plan(report)
        assert plan.count("LessThan(order_date,2025-04-01T00:00)") == 2
        assert "EqualTo(brand_id,3)" in plan and "In(status" in plan
        assert re.search("WindowGroupLimit.*Partial", plan)


def test_march_queries_prune_other_partitions(spark, corner_export, target, tmp_path):
    layout.migrate_to_monthly_partitions(spark, corner_export, target)
    for file in tmp_path.glob("*/*/*/order_month=*/*.parquet"):
        if file.parent.name != "order_month=2025-03-01":
            file.write_text("made unreadable for the test")
    tables = ChainMap(Warehouse(spark, target), open_tables(spark, corner_export))
    for job in (
        reports.orders_by_seller_and_date,
        reports.seller_sales_in_period,
        quality.order_count_in_range,
    ):
        assert text(job(spark, tables)) == text(job(spark, corner_export))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        quality.order_count_in_range(
            spark, tables, start=date(2025, 6, 1), end=date(2025, 7, 1)
        ).collect()


@pytest.mark.parametrize("hot_key", ["product_id", "order_id"])
def test_hot_key_triggers_adaptive_skew_join(spread_spark, hot_key):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        spread_spark.conf.set(f"spark.sql.adaptive.{setting}", "8k")
    spread_spark.conf.set("spark.sql.shuffle.partitions", "32")
    ids = spread_spark.range(60_000).withColumn(
        "order_date", F.expr("TIMESTAMP_NTZ '2025-03-01'")
    )
    df = ids.withColumns(
        dict.fromkeys(["order_id", "product_id", "quantity", "subtotal"], F.col("id"))
    )
    tables = {
        "shop_order": df.selectExpr(
            "order_id", "order_date", "id AS customer_id", "'PAID' AS status"
        ),
        "product": df.selectExpr(
            "product_id", "1 AS seller_id", "1 AS brand_id", "1 AS category_id"
        ),
        "order_item": materialize(
            df.withColumn(hot_key, F.expr("if(id % 3 = 0, 0, id)"))
        ),
    }
    result = reports.seller_sales_in_period(spread_spark, tables)
    assert result.collect()[0].units_sold == sum(range(60_000))
    assert re.search(rf"Join\(skew=true\) \[{hot_key}", get_query_plan(result))


def test_bucketed_facts_are_joined_without_a_shuffle(
    spread_spark, small_export, tmp_path
):
    spread_spark.sql(f"CREATE DATABASE bucketed LOCATION '{tmp_path}'")
    layout.bucket_facts_by_order(
        spread_spark, small_export, database="bucketed", buckets=3
    )
    result = quality.mismatched_order_totals(
        spread_spark, CatalogDatabase(spread_spark, "bucketed")
    )
    assert "Exchange" not in get_query_plan(result)
    assert_matches_reference_query(result, "mismatched_order_totals", small_export)


def test_customer_filtered_report_joins_before_aggregating(spark, corner_export):
    register_report_functions(spark, corner_export)
    for report in (
        reports.monthly_revenue_report(spark, corner_export, customer_id=2),
        call_report(spark, "monthly_revenue_report", customer_id=2),
    ):
        plan = get_query_plan(report)
        assert plan.count("FileScan") == 3 and plan.rindex("Aggregate") < plan.index(
            "Join"
        )
        assert text(report) == ["2025-02-01 1 6 50.02"]


def test_non_contiguous_days_are_pushed_down_as_range_filters(spark, corner_export):
    orders = filter_by_days(
        open_tables(spark, corner_export)["shop_order"],
        [date(2025, 1, 31), date(2025, 6, 1)],
    )
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(order_date" in get_query_plan(
        orders
    )
    assert text(orders.select("order_id")) == ["1", "5"]
