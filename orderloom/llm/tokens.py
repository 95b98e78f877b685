"""Executor-side helpers for preparing training tokens: BPE encoding and sequence shuffling."""

import os
from base64 import b64decode
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from xxhash import xxh3_64_intdigest

from orderloom.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    mix64,
    to_binary_array,
)
from orderloom.llm.words import SPACE, Words

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Lookup table of the bytes that never start a UTF-8 whitespace character.
_IS_NON_WHITESPACE_BYTE = ~np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)
FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Vocabulary:
    """Byte-level BPE merge ranks. The id after the highest rank is the end-of-document token."""

    name: str
    ranks: dict[bytes, int]

    @classmethod
    def from_rank_file(cls, path: str | os.PathLike) -> "Vocabulary":
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            Path(path).name, {b64decode(token): int(rank) for token, rank in lines}
        )

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.end_id < 2**16 else "<u4")

    def encoding(self) -> Encoding:
        return Encoding(
            self.name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by non-whitespace, where ``SPLIT_PATTERN`` always splits."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == SPACE) & _IS_NON_WHITESPACE_BYTE[data[1:]]
    return is_word_start


def _replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes with the Unicode replacement character."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode("utf-8", "replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return texts


class Encoder:
    """BPE encoder that encodes each distinct word only once. The token ids match those of encoding each full text."""

    def __init__(self, vocabulary: Vocabulary):
        self._encoding = vocabulary.encoding()
        self._dtype = vocabulary.dtype
        self._end_id = vocabulary.end_id
        self._token_bytes = np.zeros(self._end_id, np.int64)
        self._token_bytes[list(vocabulary.ranks.values())] = list(
            map(len, vocabulary.ranks)
        )

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text.decode()), self._dtype)

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Batch-encode words that pre-tokenization is guaranteed to separate, then split their ids by byte offset."""
        data, offsets = from_binary_array(words)
        is_safe_boundary = _find_word_starts(data)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        ids = np.concatenate(
            [
                self._ids(chunk.tobytes())
                for chunk in np.split(data, offsets[:-1][~is_safe_boundary])
            ]
        )
        return to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            * self._dtype.itemsize,
        )

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode each text as packed token ids, followed by the end-of-document id."""
        data, offsets = from_binary_array(_replace_invalid_utf8(texts))
        is_boundary = _find_word_starts(data)
        is_boundary[offsets - 1], is_boundary[offsets] = False, True
        split_offsets = np.flatnonzero(is_boundary)
        words = Words.encode(
            to_binary_array(data, split_offsets),
            np.searchsorted(split_offsets, offsets),
        )
        packed_ids, word_offsets = from_binary_array(
            self._encode_words(words.vocabulary).take(words.ids)
        )
        text_offsets = word_offsets[words.bounds] // self._dtype.itemsize
        ids = np.insert(packed_ids.view(self._dtype), text_offsets[1:], self._end_id)
        return to_binary_array(
            ids, (text_offsets + np.arange(len(text_offsets))) * self._dtype.itemsize
        )


def permute(indices: np.ndarray, domain_size: int, key: str) -> np.ndarray:
    """Map each index through a pseudo-random permutation of ``range(domain_size)``, without a lookup table.

    A Feistel network permutes the smallest power-of-four range that covers the domain. Cycle walking reapplies it to
    out-of-range results until they are in range (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """
    half_bits = np.uint64(((domain_size - 1).bit_length() + 1) // 2)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = [
        np.uint64(xxh3_64_intdigest(key.encode(), seed))
        for seed in range(FEISTEL_ROUNDS)
    ]
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= domain_size]
    return permuted.astype(np.int64)
