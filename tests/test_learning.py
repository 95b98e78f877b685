"""Tests for the ML models on a holdout month and on small datasets with known results."""

from collections import ChainMap, Counter, defaultdict
from datetime import date, timedelta
from itertools import islice
from math import isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom import learning
from orderloom.definitions import load_sql_definition
from orderloom.learning.recommend import MARKET_WEIGHT
from orderloom.sources.tables import open_tables
from tests.support.checks import assert_same_rows, collect_sorted_strings, fetch

REVENUE_LINES = f"({load_sql_definition('revenue_lines')})"


def export_with_orders_cancelled_from_may(spark, export_dir):
    """Return the export with all orders from May onward cancelled, to check the models for data leakage."""
    tables = open_tables(spark, export_dir)
    status = F.expr("if(order_date >= TIMESTAMP_NTZ '2025-05-01', 'CANCELLED', status)")
    return ChainMap(
        {"shop_order": tables["shop_order"].withColumn("status", status)}, tables
    )


def fetch_purchases(export_dir, date_condition):
    sql = f"SELECT DISTINCT customer_id, category_id, product_id FROM {REVENUE_LINES} WHERE order_day {date_condition}"
    return fetch(export_dir, sql)


@pytest.mark.parametrize(
    "job",
    [
        learning.forecast_category_demand,
        learning.predict_order_loss,
        learning.recommend_products,
        learning.segment_customers,
        learning.detect_seller_revenue_anomalies,
    ],
)
def test_models_handle_empty_and_minimal_input(
    spark, unopened_export, corner_export, job
):
    assert job(spark, unopened_export).collect() == []
    result = job(spark, corner_export).drop("anomaly").collect()
    values = [value for row in result for value in row]
    assert (
        values
        and None not in values
        and all(isfinite(value) for value in values if isinstance(value, float))
    )


def test_forecast_outperforms_constant_baseline(spark, medium_export, large_export):
    for export_dir, max_error_ratio in [(medium_export, 1.0), (large_export, 0.85)]:
        forecast = learning.forecast_category_demand(spark, export_dir).toPandas()
        errors = (
            forecast[["forecast_units", "baseline_units"]]
            .sub(forecast.actual_units, axis=0)
            .abs()
            .sum()
        )
        assert errors.forecast_units <= max_error_ratio * errors.baseline_units


def test_forecast_covers_all_known_categories_without_data_leakage(
    spark, unruly_export
):
    forecast = learning.forecast_category_demand(spark, unruly_export)
    expected_sql = f"""
        WITH known AS (
            SELECT category_id, sum(quantity) / 120 AS baseline FROM {REVENUE_LINES}
            WHERE order_day BETWEEN '2025-01-01' AND '2025-04-30' GROUP BY ALL
        )
        SELECT category_id, order_day, coalesce(sum(quantity), 0), baseline
        FROM (SELECT *, DATE '2025-05-01' + unnest(range(31))::INTEGER AS order_day FROM known)
        LEFT JOIN {REVENUE_LINES} USING (category_id, order_day) GROUP BY ALL"""
    non_negative = forecast.where("forecast_units >= 0").drop("forecast_units")
    assert_same_rows(non_negative.collect(), fetch(unruly_export, expected_sql))
    masked = learning.forecast_category_demand(
        spark, export_with_orders_cancelled_from_may(spark, unruly_export)
    )
    assert_same_rows(
        masked.drop("actual_units").collect(), forecast.drop("actual_units").collect()
    )


def test_loss_probabilities_meet_auc_and_calibration_thresholds(spark, medium_export):
    orders = learning.predict_order_loss(spark, medium_export).toPandas()
    n_pos = orders.is_lost.sum()
    n_neg = (~orders.is_lost).sum()
    roc_auc = (
        orders.loss_probability.rank()[orders.is_lost].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc >= 0.7
    assert abs(orders.loss_probability.mean() - orders.is_lost.mean()) <= 0.03


def test_loss_model_scores_all_holdout_orders_without_label_leakage(
    spark, unruly_export, target
):
    scored = learning.predict_order_loss(spark, unruly_export).where(
        "loss_probability BETWEEN 0 AND 1"
    )
    expected = "SELECT order_id, status IN ('CANCELLED', 'RETURNED') FROM shop_order WHERE order_date >= '2025-05-01'"
    assert_same_rows(
        scored.drop("loss_probability").collect(), fetch(unruly_export, expected)
    )

    learning.predict_order_loss(
        spark, export_with_orders_cancelled_from_may(spark, unruly_export), target
    )
    from_saved_model = learning.score_order_loss(spark, unruly_export, target)
    assert_same_rows(from_saved_model.collect(), scored.collect())


def test_recommendations_outperform_bestseller_baseline(spark, large_export):
    products_by_customer = defaultdict(set)
    for customer, _, product in fetch_purchases(large_export, "< '2025-05-01'"):
        products_by_customer[customer].add(product)
    buyer_counts = Counter(
        product for products in products_by_customer.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, purchased in products_by_customer.items()
        for product in islice(
            (product for product in bestsellers if product not in purchased), 10
        )
    }
    holdout = {
        (customer, product)
        for customer, _, product in fetch_purchases(large_export, ">= '2025-05-01'")
    }
    recommended = (
        learning.recommend_products(spark, large_export)
        .select("customer_id", "product_id")
        .collect()
    )
    assert len(holdout.intersection(map(tuple, recommended))) >= 2 * len(
        holdout & baseline
    )


def test_recommendations_are_top_scoring_unpurchased_products(
    spread_spark, unruly_export
):
    history = fetch_purchases(unruly_export, "< '2025-05-01'")
    buyer_counts = Counter(row[1:] for row in history)
    category_totals = Counter(row[1] for row in history)
    recommended = defaultdict(list)
    for row in sorted(
        learning.recommend_products(spread_spark, unruly_export).collect()
    ):
        recommended[row.customer_id].append(row)

    for customer in {row[0] for row in history}:
        purchased = {row[1:] for row in history if row[0] == customer}
        category_affinity = Counter(category for category, _ in purchased)
        scores = {
            product: count
            * (
                category_affinity[category] / category_totals[category]
                + MARKET_WEIGHT / len(history)
            )
            for (category, product), count in buyer_counts.items()
            if (category, product) not in purchased
        }
        rows, top_scores = (
            recommended[customer],
            sorted(scores.values(), reverse=True)[:10],
        )
        assert [row.item_rank for row in rows] == list(
            range(1, len({row.product_id for row in rows}) + 1)
        )
        assert [scores[row.product_id] for row in rows] == pytest.approx(top_scores)
        assert [
            row.score * (len(purchased) + MARKET_WEIGHT) for row in rows
        ] == pytest.approx(top_scores)


def test_segments_have_low_inertia_and_are_ordered_by_spend(spark, medium_export):
    result = learning.segment_customers(spark, medium_export)
    summaries = fetch(
        medium_export,
        f"FROM ({load_sql_definition('purchase_summaries')}) WHERE spend > 0",
    )
    assert_same_rows(result.drop("segment").collect(), summaries)

    customers = result.toPandas()
    features = np.column_stack(
        [
            customers.recency_days,
            np.log(customers[["order_count", "spend"]].astype(float)),
        ]
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(scaled)), customers.segment].sum()
        <= 0.4 * (scaled**2).sum()
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_anomaly_detection_flags_injected_outliers_but_not_trend_or_seasonality(
    spark, export
):
    rng, orders, lines = Random(9), [], []
    for day_offset in range(151):
        day = date(2025, 1, 1) + timedelta(days=day_offset)
        baseline = (20 + day_offset // 5) * (
            2 if day.weekday() >= 5 else 1
        ) + rng.randint(-4, 4)
        main_seller_order_count = {
            date(2025, 3, 8): 0,
            date(2025, 4, 15): 3 * baseline,
        }.get(day, baseline)
        for product in [1] * main_seller_order_count + [2] * (day_offset % 17 == 0):
            orders.append({"order_date": str(day)})
            subtotal = rng.randint(5, 15)
            lines.append(
                {
                    **orders[-1],
                    "order_id": len(orders),
                    "product_id": product,
                    "subtotal": subtotal,
                }
            )
    source = export(
        product=[{"seller_id": 1}, {"seller_id": 2}],
        shop_order=orders,
        order_item=lines,
    )
    flagged = learning.detect_seller_revenue_anomalies(spark, source).dropna()
    expected = ["1 2025-03-08 drop", "1 2025-04-15 spike"]
    assert (
        collect_sorted_strings(flagged.select("seller_id", "report_date", "anomaly"))
        == expected
    )
