"""Language identification by cross-parsing.

Based on Ziv and Merhav, "A measure of relative entropy between individual sequences", 1993. A text is greedily parsed
into phrases, each consisting of the longest match in a language's reference text plus the first mismatching byte. A
suffix automaton of the reference finds these in one transition per byte. Each phrase costs the bits needed to encode
an offset into the reference, which normalizes for reference length. The language with the lowest cost is predicted.

Texts are lowercased, and each run of non-letter ASCII characters is collapsed to a single space.
"""

from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import lengths_to_parent_indices, concat_ranges, to_list_array
from orderloom.llm.frames import string_or_empty
from orderloom.llm.words import (
    ALPHABETIC_TRANSLATION,
    SPACE,
    translate_bytes,
    iter_text_slices,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Texts are split into lanes of this length to vectorize parsing. Every byte is parsed, but phrases cannot span lanes.
LANE_BYTES = 512
LITERAL_BITS = 5
# Softmax temperature: a language that costs this many more bits than another is e times less likely.
BITS_PER_LOG_ODDS = 10


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated normalized bytes, with repeated spaces collapsed, and the text offsets."""
    data, offsets = translate_bytes(texts, ALPHABETIC_TRANSLATION)
    after_letter = np.append(True, data != SPACE)
    after_letter[offsets] = True
    keep_mask = (data != SPACE) | after_letter[:-1]
    return data[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Return (state, byte, next state) transitions. Paths from state 0 are exactly the substrings of ``reference``."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        next_state = suffix_link[last] = transitions[state][byte]
        if max_length[next_state] > max_length[state] + 1:
            transitions.append(dict(transitions[next_state]))
            suffix_link.append(suffix_link[next_state])
            max_length.append(max_length[state] + 1)
            suffix_link[next_state] = suffix_link[last] = len(transitions) - 1
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = suffix_link[last]
                state = suffix_link[state]
    return np.array(
        [
            (state, *edge)
            for state, edges in enumerate(transitions)
            for edge in edges.items()
        ],
        np.int32,
    )


@dataclass(frozen=True)
class LanguageModel:
    name: str
    reference_bytes: int
    moves: np.ndarray

    def parse(
        self, lanes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the phrases and the bytes unseen in the reference for each column of ``lanes``."""
        states, input_bytes, targets = self.moves.T
        alphabet = np.flatnonzero(np.bincount(input_bytes))
        width = len(alphabet) + 1
        byte_to_symbol = np.zeros(256, np.uint8)
        byte_to_symbol[alphabet] = np.arange(1, width)
        transition_table = np.zeros((targets.max() + 1) * width, np.int32)
        transition_table[states * width + byte_to_symbol[input_bytes]] = targets * width

        symbols = byte_to_symbol[lanes]
        state = np.zeros(len(lengths), np.int32)
        is_phrase_end = np.empty(lanes.shape, bool)
        for step, symbol in enumerate(symbols):
            state = transition_table[state + symbol]
            is_phrase_end[step] = state == 0
        is_phrase_end[lengths - 1, np.arange(len(lengths))] = True
        in_bounds = np.arange(len(lanes))[:, None] < lengths
        return (is_phrase_end & in_bounds).sum(axis=0), (
            (symbols == 0) & in_bounds
        ).sum(axis=0)


def cross_parse(
    texts: pa.Array, languages: list[LanguageModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase count and the fraction of bytes unseen in the reference, indexed by language and text."""
    data, offsets = _normalize_texts(texts)
    sizes = np.diff(offsets)
    lane_counts = -(-sizes // LANE_BYTES)
    text_indices = lengths_to_parent_indices(lane_counts)
    lengths = np.minimum(
        sizes[text_indices] - concat_ranges(0, lane_counts) * LANE_BYTES, LANE_BYTES
    )
    lanes = np.zeros((len(lengths), lengths.max(initial=1)), np.uint8)
    lanes[np.arange(lanes.shape[1]) < lengths[:, None]] = data
    lanes = np.ascontiguousarray(lanes.T)
    sums = np.array(
        [
            [
                np.bincount(text_indices, n, len(texts))
                for n in model.parse(lanes, lengths)
            ]
            for model in languages
        ]
    )
    return sums[:, 0], sums[:, 1] / np.maximum(sizes, 1)


def _predict_languages(
    texts: pa.Array, languages: list[LanguageModel]
) -> pa.StructArray:
    phrase_counts, unseen_fraction = cross_parse(texts, languages)
    bits = phrase_counts * np.array(
        [[log2(model.reference_bytes) + LITERAL_BITS] for model in languages]
    )
    best = bits.argmin(axis=0)
    odds = np.exp((bits.min(axis=0) - bits) / BITS_PER_LOG_ODDS)
    score = (1 - unseen_fraction[best, np.arange(len(texts))]) / odds.sum(axis=0)
    names = pa.array([model.name for model in languages]).take(best)
    return pa.StructArray.from_arrays([names, score], ["lang_pred", "score"])


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: list[LanguageModel]

    @classmethod
    def fit(
        cls,
        labeled_docs: DataFrame,
        sample_rows: int = 256,
        reference_chars: int = 1 << 16,
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

        Each language's reference is built from a hash-based sample of at most ``sample_rows`` distinct texts. Each
        contributes an equal-length passage, up to roughly ``reference_chars`` characters in total.
        """
        training = labeled_docs.select(
            F.col("lang").cast("string"), string_or_empty("text").alias("text")
        )
        training = training.where(
            F.col("lang").isNotNull() & _has_letter(F.col("text"))
        )
        training = training.withColumn("draw", F.xxhash64("text"))
        counts = dict(
            training.groupBy("lang")
            .agg(F.approx_count_distinct("draw"))
            .take(MAX_LANGUAGES + 1)
        )
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
        if not counts:
            return cls([])

        def build_model(rows: pa.Table) -> pa.Table:
            passages = rows.sort_by("draw")["passage"][:sample_rows].to_pylist()
            reference = _normalize_texts(pa.array([f" {' '.join(passages)} "]))[
                0
            ].tobytes()
            transitions = build_suffix_automaton(reference).ravel()
            columns = [
                rows["lang"][:1],
                [len(reference)],
                to_list_array(transitions, [len(transitions)]),
            ]
            return pa.table(columns, ["lang", "size", "moves"])

        # Pre-filter to about twice the sample size, so each language's task stays small regardless of skew.
        num_texts = F.map_from_arrays(
            F.lit(list(counts)), F.lit(list(counts.values()))
        )[F.col("lang")]
        sampled = training.where(
            F.col("draw") / 2.0**64 + 0.5 <= 2 * (sample_rows + 16) / num_texts
        )
        passage_chars = F.ceil(
            reference_chars / F.least(num_texts, F.lit(sample_rows))
        ).cast("int")
        start = (
            F.pmod(
                "draw", F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
            ).cast("int")
            + 1
        )
        passage = F.lower(F.make_valid_utf8(F.substring("text", start, passage_chars)))
        passages = sampled.select("lang", "draw", passage.alias("passage")).distinct()
        models = (
            passages.groupBy("lang")
            .applyInArrow(build_model, "lang string, size long, moves array<int>")
            .toArrow()
        )
        return cls(
            [
                LanguageModel(
                    name.as_py(),
                    size.as_py(),
                    transitions.values.to_numpy().reshape(-1, 3),
                )
                for name, size, transitions in zip(*models.sort_by("lang").columns)
            ]
        )

    def verdict(self, text: Column) -> Column:
        """Return the prediction for a non-null text as a struct of ``lang_pred`` and ``score``."""
        languages = self.languages
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _predict_languages(texts[text_slice], languages)
                    for text_slice in iter_text_slices(texts)
                ]
            )

        if not languages:
            return undetermined
        padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
        return F.when(_has_letter(text), identify(padded)).otherwise(undetermined)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` to ``docs``, replacing any existing columns with those names.

        Only ``text`` is used, without truncation. The score, from 0 to 1, is the predicted language's softmax
        probability times the fraction of bytes seen in its reference. Ties are broken by language name. Texts that
        are null or have no letters get ``und`` with score 0, as do all texts if no language was learned.
        """
        prediction = self.verdict(string_or_empty("text"))
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, or to rows containing a letter if no language was learned."""
        text = string_or_empty("text")
        return docs.where(
            self.verdict(text)["score"] >= min_score
            if self.languages
            else _has_letter(text)
        )
