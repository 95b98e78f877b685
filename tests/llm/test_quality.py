from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm.quality import FactorisationMachine, QualityClassifier, SparseRows
from orderloom.llm.queries import document_quality, read_table


def test_sum_of_squares_identity_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(6)
    weights = rng.normal(0, 0.5, (4, 9))
    values = rng.normal(size=5)
    features = np.array([0, 2, 3, 7, 8])
    linear_weights = weights[0, features]
    factors = weights[1:, features].T
    pairwise_sum = sum(
        factors[i] @ factors[j] * values[i] * values[j]
        for i, j in combinations(range(5), 2)
    )
    [actual] = FactorisationMachine(0.3, weights).probability(
        SparseRows(features, values, np.array([5]))
    )
    assert actual == pytest.approx(
        1 / (1 + np.exp(-(0.3 + linear_weights @ values + pairwise_sum)))
    )


def test_learns_word_metadata_interaction_without_main_effects(spark):
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'sale', 'news') AS text", "id % 4 < 2 AS shop"
    )
    labels = docs.select(
        "doc_id",
        ((F.col("text") == "sale") == F.col("shop")).cast("int").alias("quality"),
    )
    scored_df = (
        QualityClassifier.fit(docs, labels, metadata=["shop"], sample_rows=100)
        .score(docs)
        .join(labels, "doc_id")
    )
    assert all(abs(row.score - row.quality) < 0.1 for row in scored_df.collect())


def test_held_out_recall_meets_threshold_for_each_class(spark, medium_export):
    labels = read_table(spark, medium_export, "labels")
    rows = (
        document_quality(spark, medium_export)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )
