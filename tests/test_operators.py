"""Tests for the distributed operators against brute-force results, with groups that span many partitions."""

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from orderloom.model.tables import ORDER, REVENUE_SNAPSHOT
from orderloom.operators.components import connected_components
from orderloom.operators.conform import conform_to_schema
from orderloom.operators.frames import compare_rows
from orderloom.operators.heavy_hitters import estimate_heavy_hitters
from orderloom.operators.network import Network
from orderloom.operators.ordered import RANGE_PARTITION_ID, OrderedRows, add_row_numbers
from orderloom.operators.overlap import (
    OverlapThreshold,
    normalize_pair_order,
    find_overlapping_pairs,
)
from orderloom.sources import scratch
from orderloom.sources.scratch import materialize
from tests.support import brute_force
from tests.support.checks import assert_same_rows, text


def test_rows_are_numbered_without_gaps(spread_spark):
    ids = Random(1).sample(range(-(2**50), 2**50), 500)
    numbered = add_row_numbers(
        spread_spark.createDataFrame([(key,) for key in ids], "id long"),
        ["id"],
        "n",
        2**33,
    )
    assert numbered.count == 500
    assert dict(numbered.rows.collect()) == {
        key: row_number for row_number, key in enumerate(sorted(ids), 2**33)
    }


def test_ordered_scans_span_partitions_and_reset_per_group(spread_spark):
    rng = Random(2)
    rows = sorted(
        (
            5 if step % 3 else rng.randrange(40),
            step,
            rng.randrange(9) if step % 170 < 4 else None,
        )
        for step in range(600)
    )
    df = spread_spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, step int, value int"
    )
    ordered = OrderedRows.sort(df, ["step"], ["key"])
    value = F.col("value")
    scanned = (
        ordered.with_running_sum("total", value)
        .with_previous("before", value)
        .with_following("after", value)
    )

    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        for row in group:
            preceding = [
                other[2]
                for other in group
                if other[1] < row[1] and other[2] is not None
            ]
            following = [
                other[2]
                for other in group
                if other[1] > row[1] and other[2] is not None
            ]
            expected.append(
                (
                    *row,
                    sum(preceding) + (row[2] or 0),
                    [None, *preceding][-1],
                    [*following, None][0],
                )
            )
    assert_same_rows(scanned.rows.collect(), expected)
    assert (
        ordered.sliced.where("key = 5").select(RANGE_PARTITION_ID).distinct().count()
        >= 4
    )


@pytest.mark.parametrize("narrow_size", [1, 6])
@pytest.mark.parametrize(
    "overlap",
    [
        OverlapThreshold(3),
        OverlapThreshold(3, Fraction(1, 10)),
        OverlapThreshold(1, Fraction(1, 5), 5),
    ],
)
def test_overlapping_pairs_match_brute_force_across_group_size_thresholds(
    spread_spark, overlap, narrow_size
):
    rng = Random(3)
    groups = [
        {int(60 * rng.random() ** 2) for _ in range(rng.choice([2, 3, 5, 12]))}
        for _ in range(90)
    ]
    groups += [set(range(60)), set(range(20, 70)), set(range(45, 65))]
    rows = [(item, group_id) for group_id, group in enumerate(groups) for item in group]
    memberships = materialize(
        spread_spark.createDataFrame(rows, "item long, group long")
    )
    group_counts = Counter(item for item, _ in rows)
    expected = [
        (a, group_counts[a], b, group_counts[b], shared)
        for (a, b), shared in brute_force.count_pairs(groups).items()
        if shared >= overlap.min_shared
        and min(group_counts[a], group_counts[b]) >= overlap.min_groups
        and Fraction(shared, group_counts[a] + group_counts[b] - shared)
        >= overlap.min_jaccard
    ]
    assert expected
    assert_same_rows(
        normalize_pair_order(
            find_overlapping_pairs(memberships, overlap, narrow_size)
        ).collect(),
        expected,
    )


def test_groups_containing_all_items_do_not_cause_pair_explosion(spark):
    items = spark.range(200_000).toDF("item")
    groups = F.explode(F.array(F.lit(-1), F.lit(-2), F.floor(F.col("item") / 2)))
    pairs = find_overlapping_pairs(
        items.withColumn("group", groups), OverlapThreshold(min_shared=3)
    )
    assert text(pairs.groupBy("shared").count()) == ["3 100000"]


@pytest.mark.parametrize("mask_bits", [4, 63])
def test_network_metrics_match_brute_force_across_bitmask_sizes(
    spark, monkeypatch, mask_bits
):
    monkeypatch.setattr("orderloom.operators.network.MASK_BITS", mask_bits)
    monkeypatch.setattr("orderloom.operators.overlap.BLOCK_MEMBERS", 4)
    rng = Random(10)
    groups = [rng.sample(range(80), rng.choice([1, 2, 3, 6, 6, 20])) for _ in range(40)]
    rows = [(item, group_id) for group_id, group in enumerate(groups) for item in group]
    network = Network.of(
        spark.createDataFrame(rows, "item long, group long"), narrow_size=3
    )
    result = network.neighbour_counts().join(
        network.page_rank(iterations=3, damping=0.85), "item"
    )
    assert_same_rows(result.collect(), brute_force.page_rank(groups, iterations=3))


def test_intermediate_tables_do_not_exceed_input_size_for_large_overlapping_groups(
    spark, monkeypatch
):
    rng = Random(11)
    original_write = scratch._write_and_reopen
    row_counts = []
    groups = [set(rng.sample(range(2000), 500)) for _ in range(16)]
    rows = [(item, group_id) for group_id, group in enumerate(groups) for item in group]

    def write_and_record_count(*args, **kwargs):
        df = original_write(*args, **kwargs)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(scratch, "_write_and_reopen", write_and_record_count)
    degrees = dict(
        Network.of(spark.createDataFrame(rows, "item long, group long"))
        .neighbour_counts()
        .collect()
    )
    assert degrees == {
        item: len(set().union(*(g for g in groups if item in g))) - 1
        for item in set().union(*groups)
    }
    assert max(row_counts) <= len(rows)


def test_connected_components_handles_long_chain_star_and_isolated_nodes(spark):
    nodes = Random(4).sample(range(-(2**40), 2**40), 1500)
    edges = [
        *zip(nodes[:999], nodes[1:1000]),
        *[(leaf, nodes[1000]) for leaf in nodes[1000:1400]],
    ]
    edges += [(nodes[1400], nodes[1401]), (nodes[1401], nodes[1400])]
    result = connected_components(
        spark.createDataFrame([(node,) for node in nodes], "id long"),
        spark.createDataFrame(edges, "x long, y long"),
    )
    assert_same_rows(result.collect(), brute_force.components(nodes, edges))


def test_heavy_hitter_estimates_stay_within_error_bound(spark):
    session = spark.newSession()
    rng = Random(5)
    num_counters = 20
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    rows = [
        (i % 2, 2**60 + int(rng.paretovariate(0.4)) % 900, rng.randint(1, 9))
        for i in range(6000)
    ]
    df = session.createDataFrame(
        rows, "group long, item long, weight long"
    ).repartition(3)
    estimates = {
        (group, item): weight
        for group, item, weight in estimate_heavy_hitters(df, num_counters).collect()
    }
    exact = Counter()
    for group, item, weight in rows:
        exact.update({(group, item): weight, (group, None): weight})

    assert len(estimates) <= 2 * (3 * num_counters + 1) < len(exact)
    for (group, item), weight in exact.items():
        max_error = 0 if item is None else exact[group, None] / (num_counters + 1)
        assert 0 <= weight - estimates.get((group, item), 0) <= max_error


def test_compare_rows_counts_duplicates_and_is_null_safe(spark):
    left = spark.createDataFrame(
        [(1, None), (1, None), (2, "a")], "id int, name string"
    )
    right = spark.createDataFrame([(1, None), (2, "b")], "id int, name string")
    assert text(compare_rows(left, right)) == ["3 2 3"]


def test_conform_to_schema_applies_constraints_and_defaults(spark):
    df = spark.createDataFrame(
        [
            (1.5, "PAID", "1.005"),
            (2.0, "x" * 21, "1"),
            (3.0, "PAID", "10000000000.00"),
            (4.0, "PAID", None),
        ],
        "order_id double, status string, total_amount string",
    )
    fields = [field for field in ORDER.fields if field.name in df.columns]
    conformed = conform_to_schema(df, fields).collect()
    assert conformed[0] == (2, "PAID", Decimal("1.01"), None)
    assert [row.reject_reason for row in conformed[1:]] == [
        "status",
        "total_amount",
        "total_amount",
    ]
    assert conform_to_schema(df.drop("total_amount"), fields).first().total_amount == 0
    assert (
        conform_to_schema(df, REVENUE_SNAPSHOT.fields[:1]).first().snapshot_at
        is not None
    )
