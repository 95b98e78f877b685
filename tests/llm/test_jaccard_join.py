from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import frames
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.shingles import Pack, scan_posting_lists
from tests.llm.corpus import generate_text, create_texts_df, words_of
from tests.support import brute_force


def make_text_variants():
    """Generate groups of near-duplicates with similarities on both sides of the tested thresholds.

    Also includes a chain of cumulative edits, texts with a shared passage and very short texts.
    """
    rng = Random(4)
    texts = [None, "", "a", "A", "a b", "b a", "a a a a a a a", "a a a a a"]

    def apply_random_edits(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(0, 1)
            ).split()
        return " ".join(words)

    for length, num_copies in [(15, 10), (60, 25), (150, 70), (400, 4)]:
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(original, rng.randint(0, 5)) for _ in range(num_copies)
        ]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 5))
    passage = generate_text(rng, 80)
    return texts + [
        f"{generate_text(rng, rng.randint(0, 14))} {passage}" for _ in range(40)
    ]


def brute_force_similar_pairs(texts, width, percent):
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in map(words_of, texts)
    ]
    sizes = {
        (a, b): (
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(range(len(shingle_sets)), 2)
    }
    return {
        pair: (overlap, union)
        for pair, (overlap, union) in sizes.items()
        if union and 100 * overlap >= percent * union
    }


@pytest.mark.parametrize("width, percent", [(3, 90), (2, 55)])
def test_finds_all_similar_pairs_with_exact_overlap(spark, width, percent):
    texts = make_text_variants()
    pairs_df, members_df = JaccardJoin(width, percent / 100, pack_sets=16).pairs(
        create_texts_df(spark, texts)
    )
    set_id_by_doc = dict(members_df.collect())
    expected = {
        (*sorted([set_id_by_doc[a], set_id_by_doc[b]]), *sizes)
        for (a, b), sizes in brute_force_similar_pairs(texts, width, percent).items()
    }
    assert all(overlap == union for a, b, overlap, union in expected if a == b)
    assert sorted(pairs_df.collect()) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_components_match_brute_force_with_large_families_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    texts = make_text_variants()
    components_df = JaccardJoin(pack_sets=8).components(
        create_texts_df(spark, texts).repartition(3)
    )
    expected = brute_force.components(
        range(len(texts)), brute_force_similar_pairs(texts, 5, 80)
    )
    assert sorted(
        components_df.select("doc_id", "component_id", "component_size").collect()
    ) == sorted(expected)


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    original_compare = JaccardJoin._compare
    comparison_counts = []

    def compare_spy(join, candidates_df, *args, **kwargs):
        comparison_counts.append(candidates_df.count())
        return original_compare(join, candidates_df, *args, **kwargs)

    monkeypatch.setattr(JaccardJoin, "_compare", compare_spy)
    original = generate_text(Random(5), 200)
    components_df = JaccardJoin(pack_sets=32).components(
        create_texts_df(spark, [f"{original} copy{n}" for n in range(6400)])
    )
    assert components_df.select(
        "component_id", "component_size"
    ).distinct().collect() == [(0, 6400)]
    assert sum(comparison_counts) <= 3 * 6400 / 32


@settings(deadline=None, database=None)
@given(*[st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=5)] * 2)
def test_pack_overlaps_match_set_intersection_sizes(left_sets, right_sets):
    left_pack, right_pack = (
        Pack.of(np.arange(len(sets)), [np.array(sorted(s)) for s in sets])
        for sets in (left_sets, right_sets)
    )
    assert left_pack.overlaps(right_pack).tolist() == [
        [len(a & b) for b in right_sets] for a in left_sets
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(1, 9), st.integers(0, 12)), min_size=1
    )
)
def test_posting_list_scan_returns_exactly_the_pairs_within_mutual_size_bounds(entries):
    shingles, sizes, max_partner_sizes = map(list, zip(*entries))
    postings = pa.table(
        {
            "shingle": shingles,
            "family": list(range(len(sizes))),
            "size": sizes,
            "reach": max_partner_sizes,
        }
    )
    assert set(
        zip(
            *scan_posting_lists(postings, Fraction(1, 2))
            .select(["a", "b"])
            .to_pydict()
            .values()
        )
    ) == {
        (a, b)
        for a, b in combinations(range(len(sizes)), 2)
        if shingles[a] == shingles[b]
        and sizes[a] <= max_partner_sizes[b]
        and sizes[b] <= max_partner_sizes[a]
    }
