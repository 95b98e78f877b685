"""Test analytics with no SQL equivalent: graph and itemset mining against brute force, sketches against error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import partial

import pytest

from orderloom import analytics
from orderloom.definitions import load_sql_definition
from orderloom.operators.network import Network
from orderloom.session import run_concurrently
from tests.support import brute_force
from tests.support.checks import assert_same_rows, collect_sorted_strings, fetch

REVENUE_LINES_SQL = f"({load_sql_definition('revenue_lines')})"


@pytest.fixture
def on_each_export(spark, medium_export, unruly_export, unopened_export):
    """Run a job on realistic, dirty and empty exports, returning the result rows and a query function for each."""

    def run_job(job):
        export_paths = [medium_export, unruly_export, unopened_export]
        results = run_concurrently(
            spark, lambda path: job(spark, path).collect(), export_paths
        )
        return [
            (rows, partial(fetch, path)) for rows, path in zip(results, export_paths)
        ]

    return run_job


def fetch_baskets(query):
    return [
        basket
        for (basket,) in query(
            f"SELECT list(DISTINCT product_id) FROM {REVENUE_LINES_SQL} GROUP BY order_id"
        )
    ]


def test_linked_customer_accounts(on_each_export):
    for rows, query in on_each_export(analytics.linked_customer_accounts):
        accounts, first_id_by_contact, edges = (
            query("SELECT customer_id, email, phone FROM shop_customer"),
            {},
            [],
        )
        for customer_id, email, phone in accounts:
            email = email.strip(" ").encode().lower()
            digits = re.sub("[^0-9]", "", phone or "")
            for contact in filter(None, [email, digits.strip("0") and digits]):
                edges.append(
                    (customer_id, first_id_by_contact.setdefault(contact, customer_id))
                )
        assert_same_rows(
            rows, brute_force.components([account[0] for account in accounts], edges)
        )


def test_product_families(on_each_export):
    for rows, query in on_each_export(analytics.product_families):
        pairs = query(load_sql_definition("basket_pairs"))
        edges = [
            (a, b)
            for a, b, n_ab, n_a, n_b in pairs
            if n_ab >= 3 and 10 * n_ab >= n_a + n_b - n_ab
        ]
        product_ids = [
            product_id for (product_id,) in query("SELECT product_id FROM product")
        ]
        assert_same_rows(rows, brute_force.components(product_ids, edges))


def test_product_centrality(on_each_export):
    for rows, query in on_each_export(analytics.product_centrality):
        assert_same_rows(rows, brute_force.page_rank(fetch_baskets(query)))


def test_counts_neighbours_in_large_baskets_without_materializing_pairs(spark):
    first_basket_df = spark.range(0, 150_000).selectExpr("id AS item", "1L AS group")
    second_basket_df = spark.range(100_000, 200_000).selectExpr(
        "id AS item", "2L AS group"
    )
    linking_basket_df = spark.range(0, 200_000, 199_999).selectExpr(
        "id AS item", "3L AS group"
    )
    counts_df = Network.of(
        first_basket_df.union(second_basket_df).union(linking_basket_df)
    ).neighbour_counts()
    expected = ["100000 1", "149999 99999", "150000 1", "199999 50000", "99999 49999"]
    assert (
        collect_sorted_strings(counts_df.groupBy("neighbour_count").count()) == expected
    )


def test_frequent_product_sets(on_each_export):
    itemset_sizes = set()
    for rows, query in on_each_export(analytics.frequent_product_sets):
        assert_same_rows(
            rows, brute_force.find_frequent_itemsets(fetch_baskets(query), 20)
        )
        itemset_sizes |= {row.set_size for row in rows}
    assert {2, 3, 4} <= itemset_sizes


def test_approx_seller_customers(on_each_export):
    for rows, query in on_each_export(analytics.approx_seller_customers):
        exact_rows = query(f"""
            SELECT seller_id, coalesce(strftime(month_start, '%Y-%m'), 'all'), count(*), count(DISTINCT customer_id)
            FROM {REVENUE_LINES_SQL} GROUP BY seller_id, ROLLUP (month_start)""")
        for approx_row, exact_row in zip(sorted(rows), sorted(exact_rows), strict=True):
            assert approx_row[:3] == exact_row[:3]
            assert abs(approx_row.approx_customers - exact_row[3]) <= max(
                2, 0.05 * exact_row[3]
            )


def test_approx_order_value_quantiles(on_each_export):
    for rows, query in on_each_export(analytics.approx_order_value_quantiles):
        groups = query("""
            SELECT date_trunc('month', order_date)::DATE, status, list(total_amount ORDER BY total_amount)
            FROM shop_order GROUP BY ALL""")
        for row, (month, status, totals) in zip(
            sorted(rows), sorted(groups), strict=True
        ):
            assert row[:3] == (month, status, len(totals))
            for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99), strict=True):
                assert estimate in totals
                assert bisect_left(totals, estimate) <= (quantile + 0.002) * len(totals)
                assert bisect_right(totals, estimate) >= (quantile - 0.002) * len(
                    totals
                )


def test_approx_best_sellers(on_each_export):
    for rows, query in on_each_export(analytics.approx_best_sellers):
        units, month_units = Counter(), Counter()
        for month, product_id, quantity in query(
            "SELECT date_trunc('month', order_date)::DATE, product_id, quantity FROM order_item WHERE quantity > 0"
        ):
            units[month, product_id] += quantity
            month_units[month] += quantity
        assert {row[:2] for row in rows} >= {
            key for key in units if units[key] >= 0.002 * month_units[key[0]]
        }
        for month, product_id, estimate, total in rows:
            assert (
                total == month_units[month]
                and units[month, product_id] >= 0.001 * total
            )
            assert abs(estimate - units[month, product_id]) <= 0.0005 * total
