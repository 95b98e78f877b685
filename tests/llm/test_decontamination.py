from itertools import combinations
from random import Random

import pytest

from orderloom.llm.decontamination import PositionalIndex, detect_contamination
from tests.llm.corpus import create_texts_df

NGRAM_SIZE = 3


def brute_force_covered_words(docs, items, slop):
    """Return every ``(doc_id, item_id, word_index)`` within an n-gram match by trying all position combinations."""
    covered = set()
    for item_id, item_words in enumerate(map(str.split, items)):
        ngrams = {
            tuple(item_words[start : start + NGRAM_SIZE])
            for start in range(max(len(item_words) - NGRAM_SIZE + 1, bool(item_words)))
        }
        for doc_id, doc_words in enumerate(map(str.split, docs)):
            for positions in combinations(
                range(len(doc_words)), min(len(item_words), NGRAM_SIZE)
            ):
                if (
                    tuple(doc_words[pos] for pos in positions) in ngrams
                    and positions[-1] - positions[0] < len(positions) + slop
                ):
                    covered.update(
                        (doc_id, item_id, word_index)
                        for word_index in range(positions[0], positions[-1] + 1)
                    )
    return covered


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_blocks(spark, tmp_path, slop):
    rng = Random(slop)
    docs = [
        " ".join(rng.choices("aaabbcdef", k=rng.randint(0, 14))) for _ in range(120)
    ]
    items = [
        " ".join(rng.choices("abcdefz", k=length))
        for length in (0, 1, 2, 3, 3, 4, 6, 9, 9)
    ] + ["a a a a"]
    PositionalIndex.build(
        create_texts_df(spark, docs).repartition(3), str(tmp_path), segment_bytes=200
    )
    index = PositionalIndex.open(spark, str(tmp_path))
    matches = index.search(
        create_texts_df(spark, items, "item_id text"), NGRAM_SIZE, slop, block_bytes=45
    ).collect()

    covered = [
        (row.doc_id, row.item_id, word_index)
        for row in matches
        for word_index in range(row.first_word, row.last_word + 1)
    ]
    assert sorted(covered) == sorted(brute_force_covered_words(docs, items, slop))
    assert {row.gap for row in matches} == set(range(slop + 1))


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = create_texts_df(
        spark, ["one two", "three four", "One, two... THREE!"]
    ).coalesce(1)
    report = detect_contamination(
        docs, create_texts_df(spark, ["one two three"], "item_id text")
    )
    assert sorted(report.select("doc_id", "n_hit", "item_ids").collect()) == [
        (0, 0, []),
        (1, 0, []),
        (2, 3, [0]),
    ]
