from collections import Counter, defaultdict
from math import log
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom.llm.frames import workspace
from orderloom.llm.mixing import _round_rates_to_copies, apply_mix, plan_mix
from orderloom.sources.scratch import materialize
from tests.support.checks import get_query_plan

DOCUMENT_COUNTS = {"B": 900, "a": 200, "b": 200, "z": 10, "é": 150, None: 120}


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(3)
    sources = [
        source for source, count in DOCUMENT_COUNTS.items() for _ in range(count)
    ]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 0.8)), source)
        for n, source in enumerate(sources)
    ]
    return materialize(
        spark.createDataFrame(
            rows + rows[:5], "doc_id long, text string, source string"
        )
    )


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def compute_capped_targets(sizes, weights):
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in sizes
            if s not in capped and weights[s] * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return {s: capped.get(s, weights[s] * scale) for s in sizes}
        capped |= newly_capped


def test_exponentially_tilted_rates_meet_capped_targets_deterministically(docs):
    plan_df = plan_mix(docs, (5, 2, 1))
    rows = plan_df.collect()
    groups = group_by_source(rows)
    sizes = {source: sum(row.size for row in group) for source, group in groups.items()}
    targets = compute_capped_targets(sizes, dict(zip(DOCUMENT_COUNTS, (5, 2, 1) * 2)))
    assert targets["z"] == 3 * sizes["z"]
    for source, group in groups.items():
        assert (group[0].source_size, group[0].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            targets[source], rel=1e-3
        )
        assert (
            abs(sum(row.taken for row in group) - targets[source])
            <= max(row.size for row in group) / 2
        )
        assert all(abs(row.copies - row.rate) < 1 and row.copies <= 3 for row in group)
        tilts = [log(row.rate) / row.size for row in group if 0 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    rerun_df = plan_mix(docs.repartition(5), (5, 2, 1)).select("doc_id", "copies")
    assert sorted(rerun_df.collect()) == sorted(
        (row.doc_id, row.copies) for row in rows
    )

    mixed_df = apply_mix(docs, plan_df)
    assert "Python" not in get_query_plan(mixed_df)
    expected_counts = Counter(row.doc_id for row in rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_supports_named_weights_reduced_budget_and_uniform_rate_per_source(docs):
    groups = group_by_source(
        plan_mix(
            docs, {"B": 3, None: 1, "absent": 9}, budget=0.2, size_power=0
        ).collect()
    )
    total_words = sum(row.size for group in groups.values() for row in group)
    assert {
        source: group[0].target
        for source, group in groups.items()
        if any(row.copies for row in group)
    } == {
        "B": pytest.approx(0.15 * total_words),
        None: pytest.approx(0.05 * total_words),
    }
    assert len({row.rate for row in groups["B"] if row.size}) == 1


def test_rate_rounding_spreads_duplicate_rows_across_partitions_and_meets_target(
    spread_spark,
):
    duplicates_df = spread_spark.range(0, 4000, 1, 4).selectExpr(
        "7L AS doc_id", "'two words' AS text", "'only' AS source"
    )
    rates_df = duplicates_df.select(
        F.monotonically_increasing_id().alias("row")
    ).withColumns(
        {
            "key": F.lit(7),
            "stratum": F.lit("+only"),
            "size": F.lit(2),
            "rate": F.lit(0.25),
            "target": F.lit(2000.0),
        }
    )
    with workspace(spread_spark) as scratch:
        assert (
            _round_rates_to_copies(rates_df, 0, scratch)
            .select(F.spark_partition_id(), "copies")
            .distinct()
            .count()
            > 3
        )
    assert Counter(
        row.copies for row in plan_mix(duplicates_df, (1,), budget=0.25).collect()
    ) == {0: 3000, 1: 1000}


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_rejects_invalid_weights(docs, weights):
    with pytest.raises(ValueError):
        plan_mix(docs, weights)
