"""Steps with a large fan-out avoid shuffling the expanded rows."""

from orderloom.learning import recommend
from orderloom.operators.network import Network
from orderloom.sources import scratch
from tests.support import brute_force
from tests.support.checks import assert_same_rows, measure_shuffle_rows


def test_page_rank_shuffles_edges_once_then_only_scores(spread_spark, monkeypatch):
    spread_spark.conf.set("spark.sql.shuffle.partitions", "100")
    original_write = scratch._write_and_reopen
    shuffles_per_iteration = []
    items = list(range(120))
    edge_count = len(items) * (len(items) - 1)

    def write_spy(spark, df, *args, **kwargs):
        if df.columns == ["item", "score", "strength"]:
            shuffles_per_iteration.append(measure_shuffle_rows(df))
        return original_write(spark, df, *args, **kwargs)

    monkeypatch.setattr(scratch, "_write_and_reopen", write_spy)
    scores_df = Network.of(
        spread_spark.range(len(items)).selectExpr("id AS item", "1 AS group")
    ).page_rank(2, 0.85)
    assert_same_rows(
        scores_df.collect(),
        [(item, score) for item, _, score in brute_force.page_rank([items], 2)],
    )
    assert len(shuffles_per_iteration) == 2
    for shuffle_row_counts in shuffles_per_iteration:
        # Ignore the largest shuffle: it populated the cache and reappears in every iteration's query plan.
        assert sorted(shuffle_row_counts)[-2] < edge_count / 4


def test_ineligible_recommendation_candidates_are_not_shuffled(spark):
    # Each customer bought the best seller in category 0 and an unpopular product in each of nine other categories.
    rows = [
        (customer, 0, product)
        for customer in range(200)
        for product in (0, 1 + customer % 4)
    ]
    rows += [
        (customer, category, 100 * category + customer % 50)
        for customer in range(200)
        for category in range(1, 10)
    ]
    purchases_df = spark.createDataFrame(
        rows, "customer_id long, category_id long, product_id long"
    )
    candidates_df = recommend._candidates(purchases_df, count=3)
    assert sum(measure_shuffle_rows(candidates_df)) < len(rows) / 2
    assert sorted(row[:2] for row in candidates_df.collect()) == [
        (c, p) for c in range(200) for p in range(5)
    ]


def test_recommendations_are_independent_of_top_rank_cutoff(
    spark, unruly_export, monkeypatch
):
    expected = sorted(
        recommend.recommend_products(spark, unruly_export, count=3).collect()
    )
    monkeypatch.setattr(recommend, "TOP_PLACES", 2)
    assert (
        sorted(recommend.recommend_products(spark, unruly_export, count=3).collect())
        == expected
    )
