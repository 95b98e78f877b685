"""Document quality scoring with a factorisation machine.

Based on Rendle, "Factorization machines", 2010. Each feature has a linear weight and a latent vector, and pairwise
interactions are dot products of those vectors. The sum over all pairs is half the difference between the squared
sum and the sum of squares, so scoring is linear in the number of features in a document. The features are hashed
words, structural text statistics, and hashed values of any metadata columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from orderloom.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    from_binary_array,
    lengths_to_parent_indices,
    concat_ranges,
    count_values,
    to_list_array,
)
from orderloom.llm.frames import string_or_empty
from orderloom.llm.words import WHITESPACE_TRANSLATION, Words, iter_text_slices

NUM_HASH_BUCKETS = 1 << 14
_PROSE_PUNCTUATION = ".,;:'\"-()"
_BYTE_CLASSES = (
    ascii_uppercase.encode(),
    digits.encode(),
    _PROSE_PUNCTUATION.encode(),
    bytes(byte for byte in punctuation.encode() if chr(byte) not in _PROSE_PUNCTUATION),
    b"\n",
    bytes(range(128, 256)),
)
# Makes the word splitter treat each line as a single token.
_LINE_TRANSLATION_TABLE = bytes.maketrans(b"\n ", b" _")
NUM_STATISTICS = 6 + len(_BYTE_CLASSES)

TRAINING_STEPS = 800
BATCH_ROWS = 64
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.05
MAX_DEVIATIONS = 5


def _compute_text_statistics(
    texts: pa.Array, words: Words, n_buckets: np.ndarray, max_counts: np.ndarray
) -> np.ndarray:
    """Compute ``NUM_STATISTICS`` values per text, given its number of distinct word buckets and top bucket count."""
    n_words = np.maximum(words.per_text, 1)
    text_idx = lengths_to_parent_indices(words.per_text)
    adjacent_repeats = np.bincount(
        text_idx[1:][(np.diff(words.ids) == 0) & (np.diff(text_idx) == 0)],
        minlength=len(texts),
    )
    lines = Words.split(texts, _LINE_TRANSLATION_TABLE)
    distinct_lines = np.bincount(
        count_values(lengths_to_parent_indices(lines.per_text) << 32 | lines.ids)[0]
        >> 32,
        minlength=len(texts),
    )

    data, offsets = from_binary_array(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    ratios = [
        1 - n_buckets / n_words,
        adjacent_repeats / n_words,
        np.maximum(max_counts - 1, 0) / n_words,
        (lines.per_text - distinct_lines) / np.maximum(lines.per_text, 1),
        *(
            histograms[:, list(byte_class)].sum(axis=1)
            / np.maximum(np.diff(offsets), 1)
            for byte_class in _BYTE_CLASSES
        ),
    ]
    return np.column_stack(
        [
            np.log1p(words.per_text),
            np.log1p(np.diff(offsets) / n_words),
            *np.sqrt(ratios),
        ]
    )


def _extract_features(texts: pa.Array, tags: pa.ListArray) -> pa.StructArray:
    """Extract each text's ``statistics``, hash ``buckets`` and bucket ``values``. Word features are L2-normalised."""
    words = Words.split(texts, WHITESPACE_TRANSLATION)
    buckets = (words.hashes() % np.uint64(NUM_HASH_BUCKETS)).astype(np.int64)[words.ids]
    flat_idx, counts = count_values(
        lengths_to_parent_indices(words.per_text) * NUM_HASH_BUCKETS + buckets
    )
    text_idx = flat_idx // NUM_HASH_BUCKETS
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, text_idx, counts)
    n_buckets = np.bincount(text_idx, minlength=len(texts))

    tag_buckets, n_tags = from_list_array(tags)
    ends = np.repeat(lengths_to_offsets(n_buckets)[1:], n_tags)
    lengths = n_buckets + n_tags
    columns = {
        "statistics": to_list_array(
            _compute_text_statistics(texts, words, n_buckets, max_counts).ravel(),
            [NUM_STATISTICS] * len(texts),
        ),
        "buckets": to_list_array(
            np.insert(
                flat_idx % NUM_HASH_BUCKETS, ends, NUM_HASH_BUCKETS + tag_buckets
            ).astype(np.int16),
            lengths,
        ),
        "values": to_list_array(
            np.insert(np.sqrt(counts / words.per_text[text_idx]), ends, 1).astype(
                np.float32
            ),
            lengths,
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


@dataclass(frozen=True)
class SparseRows:
    """A sparse feature matrix stored as concatenated rows, one per document. Every row has at least one entry."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, raw_features: pa.StructArray, mean: np.ndarray, scale: np.ndarray
    ) -> "SparseRows":
        statistics = (
            raw_features.field("statistics")
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_STATISTICS)
        )
        z_scores = np.clip((statistics - mean) / scale, -MAX_DEVIATIONS, MAX_DEVIATIONS)
        buckets, lengths = from_list_array(raw_features.field("buckets"))
        starts = np.repeat(lengths_to_offsets(lengths)[:-1], NUM_STATISTICS)
        return cls(
            np.insert(
                buckets.astype(np.int32) + NUM_STATISTICS,
                starts,
                np.tile(np.arange(NUM_STATISTICS), len(lengths)),
            ),
            np.insert(
                raw_features.field("values").flatten().to_numpy(),
                starts,
                z_scores.ravel(),
            ),
            lengths + NUM_STATISTICS,
        )

    def take(self, row_idx: np.ndarray) -> "SparseRows":
        entry_idx = concat_ranges(
            lengths_to_offsets(self.lengths)[row_idx], self.lengths[row_idx]
        )
        return SparseRows(
            self.features[entry_idx], self.values[entry_idx], self.lengths[row_idx]
        )

    def sum_per_row(self, terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, lengths_to_offsets(self.lengths)[:-1], axis=-1)


@dataclass
class FactorisationMachine:
    """A factorisation machine. Row 0 of ``weights`` holds the linear weights; the rest hold the latent factors."""

    bias: float
    weights: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.weights.take(rows.features, axis=1) * rows.values
        sums = rows.sum_per_row(terms)
        interactions = (sums[1:] ** 2 - rows.sum_per_row(terms[1:] ** 2)).sum(
            axis=0
        ) / 2
        return (1 + np.tanh((self.bias + sums[0] + interactions) / 2)) / 2, sums, terms

    def probability(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        probability, sums, terms = self._forward(rows)
        error = (probability - labels) / len(labels)
        grads = np.repeat(sums, rows.lengths, axis=1) - terms
        grads[0] = 1
        grads *= np.repeat(error, rows.lengths) * rows.values
        return error.sum(), np.array(
            [np.bincount(rows.features, grad, self.weights.shape[1]) for grad in grads]
        )

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, n_features: int, rank: int, seed: int
    ) -> "FactorisationMachine":
        """Minimise log loss using mini-batch RMSprop with weight decay and linear learning rate decay."""
        rng = np.random.default_rng(seed)
        model = cls(
            np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)),
            np.zeros((1 + rank, n_features)),
        )
        if not len(labels):
            return model
        model.weights[1:] = rng.normal(0, 0.02, (rank, n_features))
        mean_square = np.zeros_like(model.weights)
        for learning_rate in np.linspace(
            LEARNING_RATE, 0, TRAINING_STEPS, endpoint=False
        ):
            batch_idx = rng.integers(len(labels), size=BATCH_ROWS)
            bias_grad, grads = model._gradient(rows.take(batch_idx), labels[batch_idx])
            mean_square += 0.05 * (grads**2 - mean_square)
            # A large epsilon keeps updates for rare words small, which prevents overfitting to single documents.
            model.weights -= learning_rate * (
                grads / (np.sqrt(mean_square) + 1e-3) + WEIGHT_DECAY * model.weights
            )
            model.bias -= 10 * learning_rate * bias_grad
        return model


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata column's value to a bucket. Numbers are binned by signed log2; null is its own category."""

    def to_category(col_name: str) -> Column:
        if isinstance(docs.schema[col_name].dataType, NumericType):
            return F.signum(col_name) * F.floor(
                F.log2(F.abs(F.col(col_name).cast("double")) + 1)
            )
        return F.col(col_name).cast("string")

    buckets = [
        F.pmod(
            F.xxhash64(F.lit(col_name), to_category(col_name)), F.lit(NUM_HASH_BUCKETS)
        )
        for col_name in metadata
    ]
    return F.array(*buckets).cast("array<long>")


@dataclass(frozen=True)
class QualityClassifier:
    machine: FactorisationMachine
    centre: np.ndarray
    spread: np.ndarray
    metadata: Sequence[str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        sample_rows: int = 10_000,
        rank: int = 4,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Fit to ``labels`` (``doc_id``, ``quality`` 0 or 1) using the ``text`` and ``metadata`` columns of ``docs``.

        Training uses at most ``sample_rows`` labelled documents, sampled by id hash. Null labels and ids are
        ignored, and multiple labels for the same id are averaged. If there are no labels, every score is 0.5.
        """

        @F.arrow_udf(
            "struct<statistics: array<double>, buckets: array<short>, values: array<float>>"
        )
        def extract_features_udf(texts: pa.Array, tags: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _extract_features(texts[chunk], tags[chunk])
                    for chunk in iter_text_slices(texts)
                ]
            )

        sample_key = F.xxhash64("doc_id", F.lit(seed))
        valid_labels = (
            labels.select("doc_id", "quality")
            .dropna()
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = (
            valid_labels.groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
            .orderBy(sample_key)
            .limit(sample_rows)
        )
        sample = (
            docs.select(
                "doc_id",
                string_or_empty("text").alias("text"),
                _hash_metadata(docs, metadata).alias("tags"),
            )
            .join(F.broadcast(sampled_labels), "doc_id")
            .select(
                sample_key.alias("draw"),
                "label",
                extract_features_udf("text", "tags").alias("described"),
            )
            .orderBy("draw", "described")
            .limit(sample_rows)
            .toArrow()
        )
        raw_features = sample["described"].combine_chunks()
        statistics = (
            raw_features.field("statistics")
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_STATISTICS)
        )
        mean, scale = (
            (statistics.mean(axis=0), statistics.std(axis=0) + 0.02)
            if len(sample)
            else (0.0, 1.0)
        )
        rows = SparseRows.of(raw_features, mean, scale)
        n_features = NUM_STATISTICS + 2 * NUM_HASH_BUCKETS
        model = FactorisationMachine.fit(
            rows, sample["label"].to_numpy(), n_features, rank, seed
        )
        return cls(model, mean, scale, metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``score`` column holding the predicted probability of label 1.

        Texts are not truncated, and nulls are treated as empty. Identical text and metadata give identical scores.
        """
        model = self.machine
        mean = self.centre
        scale = self.spread

        @F.arrow_udf("double")
        def predict_udf(texts: pa.Array, tags: pa.Array) -> pa.Array:
            batches = (
                SparseRows.of(_extract_features(texts[chunk], tags[chunk]), mean, scale)
                for chunk in iter_text_slices(texts)
            )
            return pa.array(
                np.concatenate([model.probability(batch) for batch in batches])
            )

        return docs.withColumn(
            "score",
            predict_udf(string_or_empty("text"), _hash_metadata(docs, self.metadata)),
        )
