"""Subword segmentation lattices and the forward-backward computations that run within each task."""

import os
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from orderloom.llm.arrays import (
    from_binary_array,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from orderloom.llm.words import SPACE, iter_text_slices

LATTICE_BYTES = 1 << 18
# The trie root represents the empty string, so its score slot is reused for the end-of-document token.
END = 0
# Weight of the current scores as a prior during re-estimation, as a total pseudocount of pieces.
PRIOR_PIECES = 1000.0


def _log_normalize(log_weights: np.ndarray) -> np.ndarray:
    return log_weights - np.logaddexp.reduce(log_weights)


@dataclass(frozen=True)
class Pieces:
    """A unigram model over byte strings, stored as a trie. A leading space in a piece marks the start of a word.

    Node ``n + 1`` is reached by ``edges[n]``, encoded as ``parent * 256 + byte``. ``scores`` holds each node's
    natural log probability, or negative infinity if the node is only a prefix of a piece.
    """

    edges: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> "Pieces":
        """Build a model from piece scores.

        Missing single bytes and the end token default to the lowest score, so every text has a segmentation.
        """
        scores = (
            dict.fromkeys(
                [b"", *(bytes([byte]) for byte in range(256))], min(scores.values())
            )
            | scores
        )
        prefixes = {
            piece[:length] for piece in scores for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        edges = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        return cls(
            edges,
            _log_normalize(np.array([scores.get(prefix, -np.inf) for prefix in nodes])),
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str | os.PathLike) -> "Pieces":
        """Load pieces and scores from a SentencePiece model, keeping those that can occur within a lowercased word.

        Unigram models store log probabilities. BPE models store negated ranks, which are converted using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=os.fspath(model_file))
        regular_ids = [
            n
            for n in range(len(model))
            if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
        ]
        scores_are_ranks = all(model.get_score(n).is_integer() for n in regular_ids)
        scores = {
            model.id_to_piece(n)
            .replace("▁", " ")
            .encode(): -np.log(rank) if scores_are_ranks else model.get_score(n)
            for rank, n in enumerate(
                sorted(regular_ids, key=model.get_score, reverse=True), 1
            )
        }
        return cls.of(
            {
                piece: scores[piece]
                for piece in scores
                if b" " not in piece[1:] and piece == piece.lower()
            }
        )

    def reestimated(self, counts: np.ndarray) -> "Pieces":
        return replace(
            self,
            scores=_log_normalize(
                np.logaddexp(self.scores + np.log(PRIOR_PIECES), _safe_log(counts))
            ),
        )

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return each word's log probability, marginalized over all segmentations."""
        lattices = (
            _Lattice(self, words[word_slice])
            for word_slice in iter_text_slices(words, LATTICE_BYTES)
        )
        return np.concatenate(
            [[], *(lattice.forward()[lattice.last] for lattice in lattices)]
        )

    def expected_counts(self, words: pa.Array, frequencies: np.ndarray) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their posterior probability."""
        counts = np.zeros(len(self.scores))
        for word_slice in iter_text_slices(words, LATTICE_BYTES):
            lattice = _Lattice(self, words[word_slice])
            alpha = lattice.forward()
            beta = lattice.backward()
            word_indices = lengths_to_parent_indices(lattice.last - lattice.first + 1)[
                lattice.starts
            ]
            posterior = np.exp(
                alpha[lattice.starts]
                + lattice.scores
                + beta[lattice.ends]
                - alpha[lattice.last][word_indices]
            )
            counts += np.bincount(
                lattice.nodes,
                posterior * frequencies[word_slice][word_indices],
                len(counts),
            )
        return counts


def _safe_log(values: np.ndarray) -> np.ndarray:
    return np.log(values, where=values > 0, out=np.full(len(values), -np.inf))


class _Lattice:
    """Segmentation lattice for a batch of words.

    Words span positions ``first`` to ``last``, and each piece occurrence is an arc from ``starts`` to ``ends``.
    Arcs are sorted by end offset within their word, so the recursions can be vectorized across words.
    """

    def __init__(self, pieces: Pieces, words: pa.Array):
        data, offsets = from_binary_array(words)
        lengths = np.diff(offsets) + 1
        self.first = offsets[:-1] + 2 * np.arange(len(words))
        self.last = self.first + lengths
        text = np.full(self.last[-1] + 1, SPACE, np.int64)
        text[concat_ranges(self.first + 1, lengths - 1)] = data

        start = concat_ranges(self.first, lengths)
        limit = np.repeat(self.last, lengths)
        end, node, arcs = start + 1, text[start] + 1, []
        while len(start):
            is_piece = pieces.scores[node] > -np.inf
            arcs.append((start[is_piece], end[is_piece], node[is_piece]))
            edge = node << 8 | text[end]
            edge_index = np.searchsorted(pieces.edges, edge)
            active = np.flatnonzero(
                (pieces.edges.take(edge_index, mode="clip") == edge) & (end < limit)
            )
            start = start[active]
            end = end[active] + 1
            node = edge_index[active] + 1
            limit = limit[active]

        starts, ends, nodes = map(np.concatenate, zip(*arcs))
        end_offsets = concat_ranges(0, lengths + 1).astype(
            np.min_scalar_type(lengths.max())
        )[ends]
        order = np.argsort(end_offsets, kind="stable")
        self.starts = starts[order]
        self.ends = ends[order]
        self.nodes = nodes[order]
        self.scores = pieces.scores[self.nodes]
        self._steps = np.append(find_run_starts(end_offsets[order]), len(order))

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        log_probs = np.full(self.last[-1] + 1, -np.inf)
        log_probs[origins] = 0
        for step in range(len(self._steps) - 1)[::direction]:
            arcs = slice(self._steps[step], self._steps[step + 1])
            np.logaddexp.at(
                log_probs, targets[arcs], log_probs[sources[arcs]] + self.scores[arcs]
            )
        return log_probs

    def forward(self) -> np.ndarray:
        """Return the log probability of the word prefix ending at each position."""
        return self._sweep(self.first, self.starts, self.ends, 1)

    def backward(self) -> np.ndarray:
        """Return the log probability of the word suffix starting at each position."""
        return self._sweep(self.last, self.ends, self.starts, -1)
