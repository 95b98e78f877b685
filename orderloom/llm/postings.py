"""Task-level routines that build and search one segment of a positional inverted index.

Word positions run consecutively across all documents in a segment, so each posting is a single integer.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    slice_by_cost,
    to_list_array,
)
from orderloom.llm.words import ALPHANUMERIC_TRANSLATION, Words

# Words are never empty, so the empty term is reserved for a segment's document list and start positions.
DOCUMENTS_TERM = ""
NO_TERM = -1
MAX_POSITION = 2**31 - 1
CANDIDATE_BATCH_SIZE = 1 << 20


def build_inverted_index(segment: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build index rows with ``segment``, ``term``, ``positions`` and, for ``DOCUMENTS_TERM`` only, ``documents``."""
    words = Words.split(docs["text"], ALPHANUMERIC_TRANSLATION)
    sorted_postings = np.sort(
        words.ids.astype(np.int64) << 32 | np.arange(len(words.ids))
    )
    positions = np.concatenate(
        [words.bounds[:-1], sorted_postings & MAX_POSITION]
    ).astype(np.int32)
    lengths = np.append(len(docs), np.bincount(words.ids))
    documents = to_list_array(
        pa.StructArray.from_arrays([docs["key"], words.per_text], ["key", "n_words"]),
        [len(docs)],
    )
    return pa.record_batch(
        {
            "segment": np.full(len(lengths), segment, np.int64),
            "term": pa.concat_arrays([pa.array([DOCUMENTS_TERM]), words.strings()]),
            "positions": to_list_array(positions, lengths),
            "documents": pa.concat_arrays(
                [documents, pa.nulls(len(lengths) - 1, documents.type)]
            ),
        }
    )


@dataclass(frozen=True)
class Windows:
    """Phrase queries. Each is a row of ``terms`` padded with ``NO_TERM``; ``items`` holds its source item's index."""

    item_ids: pa.Array
    vocabulary: pa.StringArray
    items: np.ndarray
    terms: np.ndarray

    @classmethod
    def cut(cls, items: pa.Table, window_size: int) -> "Windows":
        words = Words.split(items["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION)
        window_counts = np.maximum(words.per_text - window_size + 1, words.per_text > 0)
        item_idx = lengths_to_parent_indices(window_counts)
        positions = concat_ranges(words.bounds[:-1], window_counts)[
            :, None
        ] + np.arange(window_size)
        terms = np.where(
            positions < words.bounds[item_idx + 1, None],
            words.ids.take(positions, mode="clip"),
            NO_TERM,
        )
        unique_windows = np.unique(
            np.column_stack([item_idx, terms]).astype(np.int32), axis=0
        )
        return cls(
            items["item_id"].combine_chunks(),
            words.strings(),
            unique_windows[:, 0],
            unique_windows[:, 1:],
        )


class _PostingLists:
    """A segment's posting lists for the query terms, concatenated in term order."""

    def __init__(self, index_rows: pa.Table, n_terms: int):
        terms = index_rows["term_id"].to_numpy()
        self.positions, lengths = from_list_array(
            index_rows["positions"].combine_chunks()
        )
        self.frequency = np.zeros(n_terms + 1, np.int64)
        self.frequency[terms] = lengths
        self.frequency[NO_TERM] = MAX_POSITION
        self.first = lengths_to_offsets(self.frequency)
        self._sorted = np.append(
            np.repeat(terms << 32, lengths) | self.positions, (n_terms + 1) << 32
        )

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or ``MAX_POSITION`` if there is none."""
        base = terms.astype(np.int64) << 32
        return np.minimum(
            self._sorted[np.searchsorted(self._sorted, base + min_positions)] - base,
            MAX_POSITION,
        )


def _intersect_postings(
    postings: _PostingLists, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices and start positions where every term is at most ``slop`` words after its offset."""
    rarest_first = np.argsort(postings.frequency[terms], axis=1)
    rarest = terms[np.arange(len(terms)), rarest_first[:, 0]]
    window = lengths_to_parent_indices(postings.frequency[rarest])
    start = (
        postings.positions[
            concat_ranges(postings.first[rarest], postings.frequency[rarest])
        ]
        - rarest_first[window, 0]
    )
    window = np.repeat(window, slop + 1)
    start = np.maximum(start[:, None] - np.arange(slop + 1), 0).ravel()
    for rank in range(1, terms.shape[1]):
        offset = rarest_first[window, rank]
        term = terms[window, offset]
        expected_pos = start + offset
        is_match = (term == NO_TERM) | (
            postings.next_position(term, expected_pos) <= expected_pos + slop
        )
        window, start = window[is_match], start[is_match]
    return window, start


def _find_ordered_matches(
    postings: _PostingLists, items: np.ndarray, terms: np.ndarray, slop: int
) -> np.ndarray:
    """Return (item, first position, last position, gap) rows for the candidates whose terms occur in order."""
    window, start = _intersect_postings(postings, terms, slop)
    first = last = postings.next_position(terms[window, 0], start)
    for offset in range(1, terms.shape[1]):
        term = terms[window, offset]
        last = np.where(term == NO_TERM, last, postings.next_position(term, last + 1))

    # Any unused slop lets the same start position also match later occurrences of the final term.
    length = (terms != NO_TERM).sum(axis=1)[window]
    matches = []
    for _ in range(slop + 1):
        gap = last - first + 1 - length
        matches.append(
            np.column_stack([items[window], first, last, gap])[
                (first == start) & (gap <= slop)
            ]
        )
        last = np.where(
            length > 1,
            postings.next_position(terms[window, length - 1], last + 1),
            MAX_POSITION,
        )
    return np.concatenate(matches)


def _merge_overlaps(matches: np.ndarray) -> np.ndarray:
    if not len(matches):
        return matches
    item, first, last, gap = matches[np.lexsort((matches[:, 1], matches[:, 0]))].T
    running_max_end = np.maximum.accumulate(item << 32 | last)
    group_starts = np.flatnonzero(
        np.append(True, (item << 32 | first)[1:] > running_max_end[:-1])
    )
    ends = np.maximum.reduceat(last, group_starts)
    gaps = np.minimum.reduceat(gap, group_starts)
    return np.column_stack([item[group_starts], first[group_starts], ends, gaps])


def search_segment(index_rows: pa.Table, windows: Windows, slop: int) -> pa.Table:
    """Find matching passages in one segment, given its index rows for the query terms and ``DOCUMENTS_TERM``."""
    index_rows = index_rows.sort_by("term_id")
    doc_starts = index_rows["positions"][0].values.to_numpy()
    documents = index_rows["documents"][0].values
    postings = _PostingLists(index_rows.slice(1), len(windows.vocabulary))
    candidate_counts = postings.frequency[windows.terms].min(axis=1) * (slop + 1)

    passages = [np.empty((0, 4), np.int64)]
    for batch_slice in slice_by_cost(candidate_counts, CANDIDATE_BATCH_SIZE):
        matches = _find_ordered_matches(
            postings, windows.items[batch_slice], windows.terms[batch_slice], slop
        )
        start_doc, end_doc = np.searchsorted(doc_starts, matches[:, 1:3], "right").T
        passages.append(_merge_overlaps(matches[start_doc == end_doc]))

    item, first, last, gap = _merge_overlaps(np.concatenate(passages)).T
    doc_idx = np.searchsorted(doc_starts, first, "right") - 1
    return pa.table(
        {
            "key": documents.field("key").take(doc_idx),
            "item_id": windows.item_ids.take(item),
            "first_word": first - doc_starts[doc_idx],
            "last_word": last - doc_starts[doc_idx],
            "gap": gap,
        }
    )
