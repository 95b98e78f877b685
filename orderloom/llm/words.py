"""Vectorized word tokenization that processes a few megabytes at a time, without a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from orderloom.llm.arrays import (
    from_binary_array,
    lengths_to_parent_indices,
    slice_by_cost,
    to_binary_array,
)

CHUNK_BYTES = 4 << 20
SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps each separator to a space."""
    separators = set(separators)
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# All of these tables treat non-ASCII characters as word characters.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    byte for byte in range(128) if chr(byte) not in ascii_letters + digits
)
ALPHABETIC_TRANSLATION = _build_translation_table(
    byte for byte in range(128) if chr(byte) not in ascii_letters
)


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over slices of about ``chunk_bytes`` bytes. Texts are never split; a longer text gets its own slice."""
    return slice_by_cost(pc.binary_length(texts).to_numpy(), chunk_bytes)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches of any size so that ``column`` holds about ``chunk_bytes`` bytes per batch."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch]) if remainder else batch
        chunks = [
            combined[row_slice]
            for row_slice in iter_text_slices(combined[column], chunk_bytes)
        ]
        yield from chunks[:-1]
        remainder = chunks[-1:]
    yield from remainder
    # Python workers are reused across tasks and would otherwise retain memory that other stages need.
    pa.default_memory_pool().release_unused()


def translate_bytes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated bytes of all texts and the offsets that delimit each text."""
    data, offsets = from_binary_array(texts)
    return np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch. Text ``i`` consists of ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def encode(cls, words: pa.LargeBinaryArray, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        data, offsets = translate_bytes(texts, translation_table)
        is_word_byte = data != SPACE
        follows_boundary = np.append(True, ~is_word_byte)
        follows_boundary[offsets] = True
        is_word_start = is_word_byte & follows_boundary[:-1]
        words = to_binary_array(
            data[is_word_byte],
            np.flatnonzero(np.append(is_word_start[is_word_byte], True)),
        )
        return cls.encode(
            words, np.searchsorted(np.flatnonzero(is_word_start), offsets)
        )

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.StringArray:
        return self.vocabulary.cast(pa.binary()).view(pa.string())

    def hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )

    def byte_lengths(self) -> np.ndarray:
        return pc.binary_length(self.vocabulary).to_numpy()

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        return np.bincount(
            lengths_to_parent_indices(self.per_text),
            values[self.ids],
            len(self.per_text),
        ).astype(np.float64)
