"""Document likelihood under a unigram subword model, marginalized over all segmentations.

Based on Kudo, "Subword regularization", 2018. The pieces and their initial scores come from an existing, fixed
vocabulary. Expectation-maximization over the training word counts fits the scores to the corpus. Pieces never span
whitespace, so a document's probability is the product of its word probabilities and the end-of-document probability.
Word probabilities are computed with the forward algorithm in log space. A word unigram model with add-one smoothing
is also scored as a baseline.

Texts are split on ASCII whitespace, with A-Z lowercased. Null texts are treated as empty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import lengths_to_parent_indices, count_values, to_list_array
from orderloom.llm.frames import string_or_empty, get_column_type, workspace
from orderloom.llm.lattice import END, Pieces
from orderloom.llm.words import WHITESPACE_TRANSLATION, Words, rechunk_batches
from orderloom.sources.scratch import materialize

# Words are never empty, so the empty string serves as the end-of-document token.
END_WORD = ""
# Larger than the default, because each distinct word is processed only once per chunk.
CHUNK_BYTES = 8 << 20
MAX_COMMON_WORDS = 1 << 18


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, "text", CHUNK_BYTES):
        words = Words.split(chunk["text"], WHITESPACE_TRANSLATION)
        yield pa.record_batch(
            {"word": words.strings(), "count": np.bincount(words.ids)}
        )
        yield pa.record_batch({"word": [END_WORD], "count": [len(chunk)]})


def _reestimate_pieces(pieces: Pieces, word_counts: DataFrame, num_docs: int) -> Pieces:
    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(pieces.scores))
        for batch in batches:
            piece_counts += pieces.expected_counts(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "node": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = word_counts.where(F.col("word") != END_WORD).mapInArrow(
        compute_expected_counts, "node long, uses double"
    )
    totals = partial_counts.groupBy("node").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros(len(pieces.scores))
    piece_counts[totals["node"].to_numpy()], piece_counts[END] = (
        totals["uses"].to_numpy(),
        num_docs,
    )
    return pieces.reestimated(piece_counts)


def _score_chunk(
    docs: pa.RecordBatch, pieces: Pieces, common_counts: pa.Table
) -> pa.RecordBatch:
    """Compute the full subword score and the partial baseline score for the words in ``common_counts``."""
    words = Words.split(docs["text"], WHITESPACE_TRANSLATION)
    counts = (
        common_counts["count"]
        .take(pc.index_in(words.strings(), common_counts["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[words.ids]
    doc_word_keys, occurrences = count_values(
        lengths_to_parent_indices(words.per_text)[is_rare] << 32 | words.ids[is_rare]
    )
    rare_words = pa.StructArray.from_arrays(
        [words.strings().take(doc_word_keys & 0xFFFFFFFF), occurrences],
        ["word", "times"],
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.per_text,
            "n_common": words.sum_per_text(counts > 0).astype(np.int64),
            "log_counts": words.sum_per_text(np.log10(counts + 1)),
            "score": (
                words.sum_per_text(pieces.log_probabilities(words.vocabulary))
                + pieces.scores[END]
            )
            / log(10),
            "rare": to_list_array(
                rare_words, np.bincount(doc_word_keys >> 32, minlength=len(docs))
            ),
        }
    )


@dataclass(frozen=True)
class SubwordModel:
    """A unigram subword model with a word unigram baseline.

    ``counts`` holds each training ``word`` and its ``count``. The integer fields are totals over that table.
    """

    pieces: Pieces
    counts: DataFrame
    tokens: int
    distinct_tokens: int
    documents: int

    @classmethod
    def fit(
        cls, docs: DataFrame, pieces: Pieces, iterations: int = 2
    ) -> "SubwordModel":
        """Train on the full ``text`` of every row, including duplicates.

        The initial scores are kept if the input is empty or ``iterations`` is 0.
        """
        with workspace(docs.sparkSession):
            partial_counts = docs.select(
                string_or_empty("text").alias("text")
            ).mapInArrow(_count_words, "word string, count long")
            word_counts = materialize(
                partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
            )
        end_count = F.when(F.col("word") == END_WORD, F.col("count"))
        num_tokens, vocab_size, num_docs = (
            word_counts.agg(F.sum("count"), F.count("*"), F.sum(end_count))
            .fillna(0)
            .first()
        )
        for _ in range(iterations):
            pieces = _reestimate_pieces(pieces, word_counts, num_docs)
        return cls(pieces, word_counts, num_tokens, vocab_size, num_docs)

    def score(self, docs: DataFrame, common_words: int = MAX_COMMON_WORDS) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        ``n_tokens`` counts the words plus one end token, and ``n_known`` the tokens seen in training. ``score`` is
        the log10 probability over all segmentations, and ``base_score`` the log10 probability under the word model.

        Counts for the ``common_words`` most frequent words are sent to every task. Only the remaining words are
        joined with the counts table, which avoids join skew on frequent words.
        """
        pieces = self.pieces
        common_counts = (
            self.counts.orderBy(F.desc("count"), "word")
            .limit(common_words)
            .toArrow()
            .combine_chunks()
        )
        partial_scores = docs.select(
            "doc_id", string_or_empty("text").alias("text")
        ).mapInArrow(
            lambda batches: (
                _score_chunk(chunk, pieces, common_counts)
                for chunk in rechunk_batches(batches, "text", CHUNK_BYTES)
            ),
            f"doc_id {get_column_type(docs, 'doc_id')}, n_words long, n_common long, log_counts double, score double, "
            "rare array<struct<word: string, times: long>>",
        )
        with workspace(docs.sparkSession) as work:
            partial_scores = work.write(
                partial_scores.withColumn("row", F.monotonically_increasing_id())
            )
            rare_totals = (
                partial_scores.select("row", F.inline("rare"))
                .join(self.counts, "word")
                .groupBy("row")
                .agg(
                    F.sum("times").alias("n_rare"),
                    F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("more"),
                )
            )
            n_tokens = F.col("n_words") + 1
            log_counts = (
                F.col("log_counts") + F.zeroifnull("more") + log10(self.documents + 1)
            )
            return materialize(
                partial_scores.join(rare_totals, "row", "left").select(
                    "doc_id",
                    n_tokens.alias("n_tokens"),
                    (
                        F.col("n_common")
                        + F.zeroifnull("n_rare")
                        + min(self.documents, 1)
                    ).alias("n_known"),
                    (
                        log_counts
                        - n_tokens * log10(self.tokens + self.distinct_tokens + 1)
                    ).alias("base_score"),
                    "score",
                )
            )
