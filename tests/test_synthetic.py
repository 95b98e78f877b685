import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import correlation

import pytest

from orderloom import quality, synthetic
from orderloom.errors import InputNotReadyError, ResetRefused
from orderloom.sources.tables import open_tables
from orderloom.sources.warehouse import Warehouse
from tests.support.checks import (
    assert_matches_reference_query,
    assert_within_sampling_error,
    collect_sorted_strings,
    killed_at_publish,
    text,
)
from tests.support.shop import make_small_shop


def assert_uniform_distribution(values, choices):
    counts = Counter(values)
    assert set(counts) == set(choices)
    for count in counts.values():
        assert_within_sampling_error(count, counts.total(), 1 / len(counts))


@pytest.mark.parametrize(
    "job",
    [
        synthetic.generate_products,
        synthetic.generate_promotion_products,
        synthetic.generate_order_items,
        synthetic.dense_key_map,
        synthetic.sample_trial_dataset,
    ],
)
def test_output_is_independent_of_partitioning_and_row_order(
    spark, spread_spark, unruly_export, job
):
    repartitioned_tables = {
        name: df.repartition(5)
        for name, df in open_tables(spread_spark, unruly_export).items()
    }
    assert collect_sorted_strings(job(spark, unruly_export)) == collect_sorted_strings(
        job(spread_spark, repartitioned_tables)
    )


def test_generate_customers(spark):
    customers = synthetic.generate_customers(spark, {}).collect()
    assert [row.customer_id for row in customers] == list(range(1, 10_001))
    assert customers[41].email == "customer_0000042@example.com"
    assert all(
        re.fullmatch(r"0\d{9}", row.phone) and row.join_date == row.created_at.date()
        for row in customers
    )
    assert_uniform_distribution(
        [row.created_at.year for row in customers], range(2020, 2025)
    )
    assert_within_sampling_error(sum(row.is_active for row in customers), 10_000, 0.95)
    assert (
        synthetic.generate_customers(spark, {}, count=1, seed=43).first()
        != customers[0]
    )


def test_generate_products(spark, unruly_export, unruly_tables):
    products = synthetic.generate_products(spark, unruly_export, count=8000).collect()
    assert sorted(row.product_id for row in products) == list(range(1, 8001))
    for parent in ("category", "brand", "seller"):
        assert_uniform_distribution(
            [row[f"{parent}_id"] for row in products],
            [row[f"{parent}_id"] for row in unruly_tables[parent]],
        )
    assert all(100_000 <= row.price <= 50_000_000 for row in products)
    assert all(
        Decimal("0.7") * row.price <= row.discount_price <= row.price
        for row in products
    )
    assert_uniform_distribution([row.stock_qty for row in products], range(501))
    assert_uniform_distribution([row.rating * 10 for row in products], range(30, 51))
    years_and_flags = [
        (year, active) for year in (2022, 2023, 2024) for active in (False, True)
    ]
    assert_uniform_distribution(
        [(row.created_at.year, row.is_active) for row in products], years_and_flags
    )


def test_promotion_product_pairs_are_unique_up_to_full_cross_product(
    spark, unruly_export, unruly_tables
):
    def generate_pairs(count):
        links = synthetic.generate_promotion_products(
            spark, unruly_export, count=count
        ).collect()
        assert sorted(row.promo_product_id for row in links) == list(
            range(1, len(links) + 1)
        )
        return {(row.promotion_id, row.product_id) for row in links}

    promotion_ids, product_ids = (
        [row[f"{name}_id"] for row in unruly_tables[name]]
        for name in ("promotion", "product")
    )
    all_pairs = {
        (promotion_id, product_id)
        for promotion_id in promotion_ids
        for product_id in product_ids
    }
    existing_pairs = {
        (row["promotion_id"], row["product_id"])
        for row in unruly_tables["promotion_product"]
    }
    assert len(generate_pairs(None)) == len(existing_pairs & all_pairs)
    assert_uniform_distribution(
        [promotion_id for promotion_id, _ in generate_pairs(600)], promotion_ids
    )
    assert generate_pairs(len(all_pairs)) == all_pairs
    with pytest.raises(InputNotReadyError):
        generate_pairs(len(all_pairs) + 1)


def test_generate_orders(spark, unruly_export, unruly_tables):
    orders = sorted(
        synthetic.generate_orders(spark, unruly_export, count=20_000).collect()
    )
    assert [row.order_date.date() for row in orders] == [
        date(2025, 1, 1) + timedelta(n % 151) for n in range(20_000)
    ]
    assert all(
        0 <= (row.created_at - row.order_date).total_seconds() < 3600 for row in orders
    )
    assert {row.total_amount for row in orders} == {0}
    assert_uniform_distribution(
        [row.customer_id for row in orders],
        [row["customer_id"] for row in unruly_tables["shop_customer"]],
    )
    assert_uniform_distribution([row.order_date.hour for row in orders], range(24))
    status_probabilities = {
        "PLACED": 0.1,
        "PAID": 0.15,
        "SHIPPED": 0.15,
        "DELIVERED": 0.45,
        "CANCELLED": 0.1,
        "RETURNED": 0.05,
    }
    for status, probability in status_probabilities.items():
        assert_within_sampling_error(
            sum(row.status == status for row in orders), 20_000, probability
        )
    assert (
        sorted(synthetic.generate_orders(spark, unruly_export).collect())
        == orders[:600]
    )


def test_generate_order_items(spark, export):
    products = [{"product_id": 2**35 * n, "price": n} for n in range(6)]
    items = synthetic.generate_order_items(
        spark, export(shop_order=[{}] * 4000, product=products)
    ).collect()
    assert sorted(row.order_item_id for row in items) == list(range(1, len(items) + 1))
    assert len({(row.order_id, row.product_id) for row in items}) == len(items)
    items_per_order = Counter(row.order_id for row in items)
    assert len(items_per_order) == 4000
    assert_uniform_distribution(items_per_order.values(), range(2, 6))
    assert_uniform_distribution([row.quantity for row in items], range(1, 6))
    assert_uniform_distribution(
        [(row.product_id, row.unit_price) for row in items],
        [tuple(row.values()) for row in products[1:]],
    )
    assert all(row.subtotal == row.quantity * row.unit_price for row in items)
    assert all(
        0 <= (row.created_at - datetime(2025, 3, 10, 12)).total_seconds() < 1800
        for row in items
    )


@pytest.mark.parametrize(
    "job, lacking",
    [
        (synthetic.generate_products, "brand"),
        (synthetic.generate_orders, "shop_customer"),
        (synthetic.generate_order_items, "shop_order"),
        (synthetic.generate_order_items, "product"),
        (synthetic.generate_order_facts, "product"),
    ],
)
def test_generators_raise_when_parent_table_is_empty(spark, export, job, lacking):
    with pytest.raises(InputNotReadyError):
        job(spark, export(**{**make_small_shop(), lacking: []}))


def test_generated_facts_are_independent_of_batch_size_and_restarts(
    spark, unruly_export, tmp_path
):
    baseline_path = str(tmp_path / "whole")
    interrupted_path = str(tmp_path / "stopped")
    monthly_summary = synthetic.generate_order_facts(
        spark, unruly_export, baseline_path, batch_size=600
    ).collect()
    assert [row.order_count for row in monthly_summary] == [124, 112, 124, 120, 120]
    assert all(
        row.bad_orders == 0 and row.gross_value == row.line_value
        for row in monthly_summary
    )

    with killed_at_publish(3):
        synthetic.generate_order_facts(
            spark, unruly_export, interrupted_path, batch_size=250
        )
    assert Warehouse(spark, interrupted_path)["shop_order"].count() == 250
    synthetic.generate_order_facts(
        spark, unruly_export, interrupted_path, batch_size=250
    )
    resumed_warehouse = Warehouse(spark, interrupted_path)
    for table, expected_df in Warehouse(spark, baseline_path).items():
        assert collect_sorted_strings(
            resumed_warehouse[table]
        ) == collect_sorted_strings(expected_df)
    assert resumed_warehouse.notes["next order_id"] == 601
    assert (
        resumed_warehouse.notes["next order_item_id"]
        == sum(row.line_count for row in monthly_summary) + 1
    )


def test_warehouse_generated_from_scratch_satisfies_all_constraints(spark, target):
    seed_summary_df = synthetic.seed_dimension_tables(
        spark, {}, target, sizes={"shop_customer": 50}
    )
    assert {"brand 20 1 20 0", "category 10 1 10 0", "shop_customer 50 1 50 0"} <= set(
        text(seed_summary_df)
    )
    categories = collect_sorted_strings(
        Warehouse(spark, target)["category"].drop("created_at")
    )
    assert {"3 Home & Living None 1", "8 Kitchen 3 2"} <= set(categories)

    synthetic.generate_order_facts(spark, target, target, count=300)
    for check in (
        quality.check_violations,
        quality.unique_key_violations,
        quality.foreign_key_violations,
    ):
        assert {row.violations for row in check(spark, target).collect()} == {0}
    with pytest.raises(ResetRefused):
        synthetic.seed_dimension_tables(spark, {}, target)


def test_dense_key_map(spark, medium_export):
    rows = sorted(synthetic.dense_key_map(spark, medium_export).collect())
    customers, products = (
        [row for row in rows if row.map_name == name]
        for name in ("customer", "product")
    )
    assert (len(customers), len(products)) == quality.input_readiness(
        spark, medium_export
    ).first()
    assert [row[2:] for row in customers] == [
        (row_number, None, None) for row_number in range(1, len(customers) + 1)
    ]
    row_numbers = [row.rn for row in products]
    shuffled_row_numbers = [row.shuffled_rn for row in products]
    assert (
        row_numbers == sorted(shuffled_row_numbers) == list(range(1, len(products) + 1))
    )
    assert abs(correlation(row_numbers, shuffled_row_numbers)) < 0.3


@pytest.mark.parametrize("share", [0.02, 0.4])
def test_trial_sample_is_stratified_and_includes_related_rows(
    spark, unruly_export, unruly_tables, target, share
):
    def count_by_stratum(orders):
        return Counter(
            (row["order_date"].strftime("%Y-%m"), row["status"]) for row in orders
        )

    def get_ids(rows, column):
        return {row[column] for row in rows}

    sampled_orders = synthetic.sample_trial_dataset(
        spark, unruly_export, target, share=share
    ).collect()
    for stratum, size in count_by_stratum(unruly_tables["shop_order"]).items():
        assert abs(count_by_stratum(sampled_orders)[stratum] - max(1, size * share)) < 1
    items = [
        item
        for item in unruly_tables["order_item"]
        if item["order_id"] in get_ids(sampled_orders, "order_id")
    ]
    assert Counter({row.order_id: row.line_count for row in sampled_orders}) == Counter(
        item["order_id"] for item in items
    )
    for table, column, child_rows in [
        ("shop_customer", "customer_id", sampled_orders),
        ("product", "product_id", items),
    ]:
        written_rows = Warehouse(spark, target)[table].collect()
        assert get_ids(written_rows, column) == get_ids(child_rows, column) & get_ids(
            unruly_tables[table], column
        )


def test_rows_with_long_names_or_unknown_parents_are_written_untruncated_and_counted_as_invalid(
    spark, export, target
):
    categories = [{"category_name": "x" * 100 + suffix} for suffix in "ab"] + [
        {"parent_category_id": 99},
        {},
    ]
    source = export(**{**make_small_shop(), "category": categories})
    seed_summary_df = synthetic.seed_dimension_tables(spark, source, target)
    assert "category 4 1 4 3" in text(seed_summary_df)
    assert_matches_reference_query(seed_summary_df, "seed_dimension_tables", source)
    written_df = Warehouse(spark, target)["category"].selectExpr(
        "length(category_name)", "parent_category_id", "level"
    )
    assert collect_sorted_strings(written_df) == [
        "101 None 1",
        "101 None 1",
        "6 None 1",
        "6 None 2",
    ]
