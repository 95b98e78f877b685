"""Task-level routines for the Jaccard join: build shingle sets, scan posting lists, and compare packs of sets.

Each shingle is encoded as one integer: a 54-bit hash, with 6 higher bits that decrease as its length increases.
Long words are rare, so an ascending sort starts with the shingles least likely to occur in other documents.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from orderloom.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    mix64,
    slice_by_cost,
    count_values,
    to_list_array,
)
from orderloom.llm.words import WHITESPACE_TRANSLATION, Words

HASH_BITS = 54
LONGEST = 63
NUM_COUNTERS = 1 << 22
PAIR_BATCH_SIZE = 1 << 20
COLUMN_BATCH_SIZE = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. A non-empty text under ``width`` words yields one shingle."""
    words = Words.split(texts, WHITESPACE_TRANSLATION)
    pad_lengths = np.where(words.per_text > 0, np.maximum(width - words.per_text, 0), 0)
    pad_positions = np.repeat(words.bounds[1:], pad_lengths)
    word_hashes, word_lengths = (
        np.insert(values[words.ids], pad_positions, 0)
        for values in (words.hashes(), words.byte_lengths())
    )

    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    lengths = np.zeros(n_shingles, np.int64)
    for offset in range(width):
        hashes = mix64(hashes + word_hashes[offset : offset + n_shingles])
        lengths += word_lengths[offset : offset + n_shingles]
    codes = np.maximum(LONGEST - lengths, 0) << HASH_BITS | (
        hashes >> np.uint64(64 - HASH_BITS)
    ).astype(np.int64)
    spans = pairwise(lengths_to_offsets(words.per_text + pad_lengths).tolist())
    sorted_shingles = (
        np.sort(codes[start : max(start, stop - width + 1)]) for start, stop in spans
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


def count_shared_shingles(sets: list[np.ndarray]) -> pa.RecordBatch:
    """Return the ``counter`` index and number of containing ``sets`` for each shingle found in multiple sets."""
    shingles, counts = count_values(np.concatenate(sets))
    return pa.record_batch(
        {"counter": shingles[counts > 1] % NUM_COUNTERS, "sets": counts[counts > 1]}
    )


def min_prefix_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return how many prefix shingles two matching sets must share, given the size of the smaller set.

    Requiring more than one makes prefixes slightly longer, but prunes pairs that share a phrase by chance
    (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
    """
    return np.minimum(_min_overlap(sizes, threshold), 4 + sizes // 50)


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def build_set_profiles(
    sets: list[np.ndarray], frequency_levels: np.ndarray, threshold: Fraction
) -> dict[str, pa.Array]:
    """Compute each set's ``digest``, ``size``, ``prefix`` and ``family``.

    Shingles are ordered by ascending frequency, and prefixes are long enough that any matching pair shares
    ``min_prefix_overlap`` prefix shingles. The family is a grouping key: the first of the most frequent shingles
    in the prefix, which is usually the same for near-duplicates.
    """
    sizes = np.fromiter(map(len, sets), np.int64)
    prefixes = []
    families = []
    for shingles, prefix_length in zip(
        sets,
        sizes - _min_overlap(sizes, threshold) + min_prefix_overlap(sizes, threshold),
    ):
        levels = frequency_levels[shingles & (NUM_COUNTERS - 1)]
        prefix_idx = np.argsort(levels, kind="stable")[:prefix_length]
        prefixes.append(shingles[prefix_idx])
        families.append(
            shingles[prefix_idx[levels[prefix_idx].argmax()]] if len(shingles) else None
        )
    return {
        "digest": pa.array([xxh3_128_digest(shingles.tobytes()) for shingles in sets]),
        "size": pa.array(sizes),
        "prefix": to_list_array(np.concatenate(prefixes), list(map(len, prefixes))),
        "family": pa.array(families, pa.int64()),
    }


def combine_entries(
    shingle: np.ndarray, family: np.ndarray, size: np.ndarray, reach: np.ndarray
) -> list[np.ndarray]:
    """Aggregate index entries by shingle and family, keeping the min size and max reach so no candidate is lost."""
    order = np.lexsort((family, shingle))
    group_starts = find_run_starts(shingle[order], family[order])
    size_bounds = np.minimum.reduceat(size[order], group_starts), np.maximum.reduceat(
        reach[order], group_starts
    )
    return [shingle[order[group_starts]], family[order[group_starts]], *size_bounds]


def build_index_entries(
    profiles: pa.RecordBatch, threshold: Fraction
) -> pa.RecordBatch:
    """Build inverted index entries for a batch of prefixes, encoding each entry's position as its ``reach``.

    The reach is the largest candidate set size that can still meet the threshold when this shingle counts towards
    the required prefix overlap.
    """
    shingle, lengths = from_list_array(profiles["prefix"])
    family, size = (
        np.repeat(profiles[name].to_numpy(), lengths) for name in ("family", "size")
    )
    max_overlap = size - np.maximum(
        concat_ranges(1, lengths) - min_prefix_overlap(size, threshold), 0
    )
    reach = (
        max_overlap
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - size
    )
    return pa.record_batch(
        combine_entries(shingle, family, size, reach),
        ["shingle", "family", "size", "reach"],
    )


def scan_posting_lists(entries: pa.Table, threshold: Fraction) -> pa.Table:
    """Count the ``lists`` where families ``a`` < ``b`` pass the positional filter, along with the count ``needed``.

    Each posting list is split into blocks of equal set size, sorted by position. An entry probes only the blocks
    from its own size up to its reach, and stops scanning each at the first position that fails the filter.
    """
    columns = combine_entries(
        *(entries[name].to_numpy() for name in ("shingle", "family", "size", "reach"))
    )
    order = np.lexsort((-columns[3], columns[2], columns[0]))
    shingle, family, size, reach = (column[order] for column in columns)
    list_key = (
        lengths_to_parent_indices(
            np.diff(find_run_starts(shingle), append=len(shingle))
        )
        << 32
    )
    block_starts = find_run_starts(shingle, size)
    block_idx = lengths_to_parent_indices(np.diff(block_starts, append=len(shingle)))
    position_key = (block_idx << 32) - reach
    n_blocks_to_probe = (
        np.searchsorted((list_key + size)[block_starts], list_key + reach, "right")
        - block_idx
    )

    partial_counts = []
    for batch_slice in slice_by_cost(
        np.searchsorted(list_key, list_key, "right") - block_starts[block_idx],
        PAIR_BATCH_SIZE,
    ):
        counts = np.maximum(n_blocks_to_probe[batch_slice], 0)
        probe = lengths_to_parent_indices(counts) + batch_slice.start
        probed_blocks = concat_ranges(block_idx[batch_slice], counts)
        scan_start = np.maximum(block_starts[probed_blocks], probe + 1)
        n_candidates = np.maximum(
            np.searchsorted(position_key, (probed_blocks << 32) - size[probe], "right")
            - scan_start,
            0,
        )
        probe = np.repeat(probe, n_candidates)
        a = family[probe]
        b = family[concat_ranges(scan_start, n_candidates)]
        pairs = pa.table(
            {
                "a": np.minimum(a, b),
                "b": np.maximum(a, b),
                "needed": min_prefix_overlap(size[probe], threshold),
            }
        )
        partial_counts.append(
            pairs.group_by(["a", "b"], use_threads=False).aggregate(
                [("needed", "count"), ("needed", "min")]
            )
        )
    return pa.concat_tables(partial_counts).rename_columns(
        ["a", "b", "lists", "needed"]
    )


@dataclass(frozen=True)
class Pack:
    """A group of similar sets, delta-encoded as symmetric differences from a reference set, the ``leader``."""

    set_ids: np.ndarray
    sizes: np.ndarray
    leader: np.ndarray
    differences: np.ndarray
    difference_sizes: np.ndarray

    @classmethod
    def of(cls, set_ids: np.ndarray, sets: list[np.ndarray]) -> "Pack":
        """Build a pack whose leader is the medoid: the set with the smallest total difference from the others."""
        shingles, counts = count_values(np.concatenate(sets))
        leader = max(
            sets,
            key=lambda shingle_set: (
                2 * counts[np.searchsorted(shingles, shingle_set)] - len(sets)
            ).sum(),
        )
        differences = [
            np.setxor1d(shingle_set, leader, assume_unique=True) for shingle_set in sets
        ]
        sizes, difference_sizes = (
            np.fromiter(map(len, arrays), np.int64) for arrays in (sets, differences)
        )
        return cls(
            set_ids, sizes, leader, np.concatenate(differences), difference_sizes
        )

    def _incidence(self, shingles: np.ndarray) -> np.ndarray:
        """Build an incidence matrix of sets by sorted ``shingles``, with 1 where a set differs from the leader."""
        col_idx = np.minimum(
            np.searchsorted(shingles, self.differences), len(shingles) - 1
        )
        is_present = shingles[col_idx] == self.differences
        matrix = np.zeros((len(self.sizes), len(shingles)), np.float32)
        matrix[
            lengths_to_parent_indices(self.difference_sizes)[is_present],
            col_idx[is_present],
        ] = 1
        return matrix

    def overlaps(self, other: "Pack") -> np.ndarray:
        """Return the pairwise intersection sizes between the sets in this pack and those in ``other``.

        Only the leaders are compared in full. Other distances are derived from theirs: each shingle in which a set
        differs from its leader changes the Hamming distance by one, unless the other set differs in it too.
        """
        leader_diff = np.setxor1d(self.leader, other.leader, assume_unique=True)

        def get_distance_deltas(shingles: np.ndarray) -> np.ndarray:
            in_leader_diff = np.searchsorted(
                leader_diff, shingles, "right"
            ) > np.searchsorted(leader_diff, shingles)
            return np.where(in_leader_diff, np.float32(-1), np.float32(1))

        left_deltas, right_deltas = (
            np.bincount(
                lengths_to_parent_indices(pack.difference_sizes),
                get_distance_deltas(pack.differences),
                len(pack.sizes),
            )
            for pack in (self, other)
        )
        distance = float(len(leader_diff)) + left_deltas[:, None] + right_deltas
        shared_diffs = np.intersect1d(
            count_values(self.differences)[0],
            count_values(other.differences)[0],
            assume_unique=True,
        )
        for start in range(0, len(shared_diffs), COLUMN_BATCH_SIZE):
            shingles = shared_diffs[start : start + COLUMN_BATCH_SIZE]
            distance -= (
                2
                * (self._incidence(shingles) * get_distance_deltas(shingles))
                @ other._incidence(shingles).T
            )
        return (self.sizes[:, None] + other.sizes - distance.astype(np.int64)) // 2

    def links(self, other: "Pack", threshold: Fraction) -> np.ndarray:
        """Return one (lower set id, higher set id, intersection size, union size) row per matching pair."""
        intersection = self.overlaps(other)
        union = self.sizes[:, None] + other.sizes - intersection
        is_match = intersection * threshold.denominator >= union * threshold.numerator
        left, right = np.nonzero(
            np.triu(is_match, 1) if self.set_ids[0] == other.set_ids[0] else is_match
        )
        a, b = self.set_ids[left], other.set_ids[right]
        return np.column_stack(
            [
                np.minimum(a, b),
                np.maximum(a, b),
                intersection[left, right],
                union[left, right],
            ]
        )


def build_spanning_stars(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges`` to one star per connected component, linking its minimum node to each of its other nodes."""
    nodes = count_values(edges[:, :2].ravel())[0]
    a, b = np.searchsorted(nodes, edges[:, :2]).T
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return np.column_stack([nodes[root], nodes])[nodes[root] != nodes]
