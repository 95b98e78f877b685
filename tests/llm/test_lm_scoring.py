from collections import Counter
from math import exp, log, prod
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.lattice import END, Pieces
from orderloom.llm.lm_scoring import SubwordModel
from orderloom.llm.queries import SUBWORD_MODEL_FILE
from orderloom.llm.storage import get_vocabulary_path
from tests.llm.corpus import generate_text, create_texts_df, words_of
from tests.support.checks import assert_same_rows

PIECES = Pieces.of(
    {
        b" ": -2.0,
        b"a": -1.0,
        b"b": -2.5,
        b"ab": -1.5,
        b" a": -2.0,
        b"bab": -3.0,
        "é".encode(): -6.0,
    }
)
WORDS = ["a", "abab", "bababab", "aéz", "ba"]


def get_trie_node_bytes():
    """Return the byte prefix represented by each trie node."""
    prefixes = [b""]
    for edge in PIECES.edges.tolist():
        prefixes.append(prefixes[edge >> 8] + bytes([edge & 255]))
    return prefixes


PIECE_PROBABILITIES = {
    piece: exp(score) for piece, score in zip(get_trie_node_bytes(), PIECES.scores)
}


def enumerate_segmentations(text: bytes) -> list[list[bytes]]:
    prefixes = [
        text[:length]
        for length in range(1, len(text) + 1)
        if PIECE_PROBABILITIES.get(text[:length])
    ]
    return (
        [
            [prefix, *rest]
            for prefix in prefixes
            for rest in enumerate_segmentations(text[len(prefix) :])
        ]
        if text
        else [[]]
    )


def probability(text: str) -> float:
    return sum(
        prod(map(PIECE_PROBABILITIES.get, pieces))
        for pieces in enumerate_segmentations(text.encode())
    )


def test_document_likelihood_sums_over_all_segmentations(spark):
    texts = [None, "a", "ABab\n ba  aéz"]
    docs = create_texts_df(spark, texts)
    scores = dict(
        SubwordModel.fit(docs, PIECES, iterations=0)
        .score(docs)
        .select("doc_id", "score")
        .collect()
    )
    expected = [
        probability("".join(f" {word}" for word in words_of(text)))
        * PIECE_PROBABILITIES[b""]
        for text in texts
    ]
    assert [10 ** scores[n] for n in range(len(texts))] == pytest.approx(
        expected, rel=1e-9, abs=0
    )
    assert sum(PIECE_PROBABILITIES.values()) == pytest.approx(1)


def test_expected_counts_weight_segmentations_by_posterior_probability():
    expected = Counter()
    for frequency, word in enumerate(WORDS, 1):
        for pieces in enumerate_segmentations(f" {word}".encode()):
            for piece in pieces:
                expected[piece] += (
                    frequency
                    * prod(map(PIECE_PROBABILITIES.get, pieces))
                    / probability(f" {word}")
                )
    counts = PIECES.expected_counts(pa.array(WORDS), np.arange(1, len(WORDS) + 1))
    assert counts == pytest.approx([expected[piece] for piece in get_trie_node_bytes()])


def test_long_word_does_not_underflow():
    expected = log(PIECE_PROBABILITIES[b" "]) + 70_000 * log(PIECE_PROBABILITIES[b"b"])
    assert PIECES.log_probabilities(pa.array(["b" * 70_000])) == pytest.approx(
        [expected]
    )


def test_training_improves_held_out_scores_and_common_word_limit_does_not_change_them(
    spark,
):
    rng = Random(8)
    train_df, held_out_df = (
        create_texts_df(spark, [generate_text(rng, 50) for _ in range(count)])
        for count in (200, 20)
    )
    initial_pieces = Pieces.from_sentencepiece(get_vocabulary_path(SUBWORD_MODEL_FILE))
    untrained, trained = (
        SubwordModel.fit(train_df, initial_pieces, iterations) for iterations in (0, 2)
    )
    scores = sorted(trained.score(held_out_df).collect())
    assert all(
        new.score > 0.7 * old.score
        for new, old in zip(scores, sorted(untrained.score(held_out_df).collect()))
    )
    assert (
        np.exp(trained.pieces.scores).sum() == pytest.approx(1)
        and trained.pieces.scores[END] > initial_pieces.scores[END]
    )
    assert_same_rows(trained.score(held_out_df, common_words=5).collect(), scores)
