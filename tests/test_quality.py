import pytest

from orderloom import quality
from orderloom.errors import InputNotReadyError
from orderloom.sources.tables import open_tables
from tests.support.checks import collect_sorted_strings, text
from tests.support.shop import make_small_shop, product_payload, rows_to_dicts


@pytest.fixture
def faulty(export):
    """Return a factory that exports the valid shop dataset with one row updated, or appended if it does not exist."""

    def inject_fault(table, row_number, **overrides):
        shop = make_small_shop()
        shop[table][row_number - 1 : row_number] = [
            {**shop[table][min(row_number, len(shop[table])) - 1], **overrides}
        ]
        return export(**shop)

    return inject_fault


def get_violations_by_rule(result):
    return {row.rule: row.violations for row in result.collect() if row.violations}


def test_consistent_tables_pass_validation(spark, corner_export):
    assert text(quality.validate_warehouse(spark, corner_export)) == [
        "5 10 2 2 2.00 0 0 2"
    ]


def test_date_drift_causes_orphan_item_and_total_mismatch(spark, faulty):
    source = faulty("order_item", 1, order_date="2025-01-31 23:59:58")
    assert text(quality.validate_warehouse(spark, source)) == ["5 10 1 2 1.67 1 1 2"]
    assert text(
        quality.orphan_order_items(spark, source).select("order_item_id", "reason")
    ) == ["1 date_drift"]
    assert text(
        quality.mismatched_order_totals(spark, source).select("order_id", "difference")
    ) == ["1 40.00"]
    assert get_violations_by_rule(quality.foreign_key_violations(spark, source)) == {
        "line_order_date": 1
    }


def test_order_without_lines_only_lowers_overall_average(spark, faulty):
    source = faulty("shop_order", 6, order_id=6, total_amount="9.99")
    assert text(quality.validate_warehouse(spark, source)) == ["6 10 2 2 2.00 0 0 2"]
    assert text(quality.avg_items_per_order(spark, source)) == ["1.67"]


def test_check_constraints_report_multiple_violations_per_row_and_ignore_nulls(
    spark, faulty
):
    zero_quantity = faulty("order_item", 7, quantity=0)
    assert get_violations_by_rule(quality.check_violations(spark, zero_quantity)) == {
        "line_quantity": 1,
        "line_subtotal": 1,
    }
    assert (
        get_violations_by_rule(
            quality.check_violations(spark, faulty("shop_order", 4, status=None))
        )
        == {}
    )


def test_readiness_reports_all_missing_tables_then_all_missing_columns(
    spark, corner_export, tmp_path
):
    tables = open_tables(spark, corner_export)

    def copy_with_missing_columns(*names):
        for name in names:
            tables[name].drop("brand_id", "price").write.parquet(
                str(tmp_path / f"{name}.parquet")
            )

    copy_with_missing_columns("shop_customer", "product", "brand")
    with pytest.raises(InputNotReadyError, match="tables: seller, category$"):
        quality.input_readiness(spark, tmp_path)
    copy_with_missing_columns("seller", "category")
    with pytest.raises(
        InputNotReadyError,
        match="columns: product.brand_id, product.price, brand.brand_id$",
    ):
        quality.input_readiness(spark, tmp_path)


def test_readiness_requires_one_customer_and_five_priced_products(
    spark, export, faulty
):
    with pytest.raises(InputNotReadyError, match="shop_customer has no rows"):
        quality.input_readiness(spark, export())
    with pytest.raises(InputNotReadyError, match="Only 4 products"):
        quality.input_readiness(spark, faulty("product", 5, price=0))


def test_duplicate_order_detection_compares_total_quantity_per_product(spark, export):
    times = ["12:00:00", "12:01:00", "12:02:00.000001", "12:02:01"]
    source = export(
        shop_order=[{"order_date": f"2025-03-10 {time}"} for time in times],
        order_item=rows_to_dicts(
            "order_id quantity", (1, 2), (2, 1), (2, 1), (3, 2), (4, 3)
        ),
    )
    assert text(
        quality.double_submitted_orders(spark, source).select(
            "order_id", "previous_order_id"
        )
    ) == ["2 1"]


def test_price_update_is_effective_from_received_timestamp(spark, export):
    price_updates = [
        {
            "target_table": "product",
            "received_at": "2025-06-10",
            "payload": product_payload(price=price),
        }
        for price in ("20", "30", "0.004")
    ]
    lines = [
        {"order_date": "2025-06-09 23:59:59"},
        {"order_date": "2025-06-10"},
        {"product_id": 2},
    ]
    source = export(
        product=[{"price": 10}], dimension_feed=price_updates, order_item_feed=lines
    )
    audit = quality.line_price_audit(spark, source).select(
        "feed_id", "list_price", "notice_feed_id"
    )
    assert collect_sorted_strings(audit) == ["1 10.00 None", "2 30.00 2"]
