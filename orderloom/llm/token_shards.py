"""Write token ids to binary shards in training order.

Documents, each followed by the EOS token, are concatenated and split into fixed-length sequences. A keyed Feistel
permutation assigns each sequence a global slot, and each range of slots forms one shard: raw little-endian ids at a
fixed stride, with no headers. A trainer can read shuffled data sequentially and resume at any slot with one seek.

The output folder contains ``shard-*.bin``, the Parquet table ``index``, and ``layout.json``, which is written last.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    to_list_array,
    to_binary_array,
)
from orderloom.llm.frames import string_or_empty, get_column_type, workspace
from orderloom.llm.storage import new_file, open_seekable
from orderloom.llm.tokens import Encoder, Vocabulary, permute
from orderloom.llm.words import rechunk_batches
from orderloom.sources import files

LAYOUT_FILE = "layout.json"
CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class ShardLayout:
    """The metadata a reader needs to locate a slot's bytes in the shard files."""

    vocabulary: str
    dtype: str
    end_id: int
    tokens: int
    sequence_tokens: int
    shard_sequences: int
    key: str

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_tokens)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_tokens * self.token_bytes


def shard_name(shard: int) -> str:
    return f"shard-{shard:08}.bin"


def _tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document into packed ``ids``, with their ``start`` token offset within partition ``part``."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        token_bytes = vocabulary.dtype.itemsize
        next_offset = 0
        for chunk in rechunk_batches(batches, "text", CHUNK_BYTES):
            ids = encoder.encode(chunk["text"])
            offsets = next_offset + from_binary_array(ids)[1] // token_bytes
            partition_ids = np.full(len(chunk), TaskContext.get().partitionId())
            next_offset = offsets[-1]
            columns = [
                chunk["doc_id"],
                partition_ids,
                offsets[:-1],
                np.diff(offsets),
                ids.cast(pa.binary()),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "part", "start", "n_tokens", "ids"]
            )

    schema = f"doc_id {get_column_type(docs, 'doc_id')}, part long, start long, n_tokens long, ids binary"
    return docs.select("doc_id", string_or_empty("text").alias("text")).mapInArrow(
        encode_partition, schema
    )


def _split_at_sequence_boundaries(
    docs: pa.RecordBatch,
    partition_offsets: np.ndarray,
    layout: ShardLayout,
    shard_range: range,
) -> pa.RecordBatch:
    """Split documents at sequence boundaries and keep the fragments assigned to shards in ``shard_range``."""
    seq_len = layout.sequence_tokens
    data, doc_offsets = from_binary_array(docs["ids"])
    start = partition_offsets[docs["part"].to_numpy()] + docs["start"].to_numpy()
    n_fragments = (
        (start + docs["n_tokens"].to_numpy() - 1) // seq_len - start // seq_len + 1
    )
    doc_idx = lengths_to_parent_indices(n_fragments)
    sequence_idx = concat_ranges(start // seq_len, n_fragments)
    token_offsets = np.maximum(start[doc_idx], sequence_idx * seq_len)
    byte_offsets = np.append(
        doc_offsets[doc_idx] + (token_offsets - start[doc_idx]) * layout.token_bytes,
        len(data),
    )
    slot = permute(sequence_idx, layout.sequences, layout.key)
    shard = slot // layout.shard_sequences
    columns = [
        shard,
        slot,
        token_offsets,
        docs["doc_id"].take(doc_idx),
        to_binary_array(data, byte_offsets).cast(pa.binary()),
    ]
    fragments = pa.record_batch(columns, ["shard", "slot", "place", "doc_id", "ids"])
    return fragments.filter((shard >= shard_range.start) & (shard < shard_range.stop))


def _write_shard(fragments: pa.Table, layout: ShardLayout, folder: str) -> pa.Table:
    """Write one shard from its document fragments and return its index rows."""
    fragments = fragments.sort_by([("slot", "ascending"), ("place", "ascending")])
    slot_starts = find_run_starts(fragments["slot"].to_numpy())
    data, offsets = from_binary_array(fragments["ids"].combine_chunks())
    n_tokens = np.diff(offsets[slot_starts], append=len(data)) // layout.token_bytes
    sequences = np.full(
        (len(slot_starts), layout.sequence_tokens), layout.end_id, layout.dtype
    )
    sequences[np.arange(layout.sequence_tokens) < n_tokens[:, None]] = data.view(
        layout.dtype
    )
    with new_file(folder, shard_name(fragments["shard"][0].as_py())) as shard_file:
        shard_file.write(sequences.data)
    return pa.table(
        {
            "slot": fragments["slot"].take(slot_starts),
            "shard": fragments["shard"].take(slot_starts),
            "byte_offset": np.arange(len(slot_starts)) * layout.stride,
            "sequence": pc.divide(
                fragments["place"].take(slot_starts), layout.sequence_tokens
            ),
            "n_tokens": n_tokens,
            "doc_ids": to_list_array(
                fragments["doc_id"].combine_chunks(),
                np.diff(slot_starts, append=len(fragments)),
            ),
            "sha256": [sha256(sequence).hexdigest() for sequence in sequences],
        }
    )


@dataclass(frozen=True)
class TokenShards:
    spark: SparkSession
    folder: str
    layout: ShardLayout

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        vocabulary: Vocabulary,
        key: str = "0",
        sequence_tokens: int = 2048,
        shard_sequences: int = 2048,
        waves: int = 2,
    ) -> "TokenShards":
        """Tokenize the ``text`` of ``docs`` and write shards to a new folder. ``key`` seeds the sequence order.

        Documents are concatenated in row order, so sort them first for output that is independent of partitioning.
        Duplicate rows are kept, null or empty text yields only the EOS token, and the last sequence is padded with
        EOS tokens. Empty input produces no shards. Shards are written in ``waves`` passes, each of which shuffles
        only its own tokens; this reduces disk usage without changing the output.
        """
        if min(sequence_tokens, shard_sequences, waves) < 1:
            raise ValueError("Sequences, shards and waves must not be empty")
        spark = docs.sparkSession
        id_type = get_column_type(docs, "doc_id")
        folder = files.make_empty_folder(spark, folder)
        with workspace(spark) as scratch:
            tokenized = scratch.write(
                _tokenize_documents(docs, vocabulary), compression="zstd"
            )
            token_counts = dict(tokenized.groupBy("part").sum("n_tokens").collect())
            partition_offsets = lengths_to_offsets(
                [
                    token_counts.get(part, 0)
                    for part in range(max(token_counts, default=0) + 1)
                ]
            )
            vocab_metadata = vocabulary.name, vocabulary.dtype.str, vocabulary.end_id
            layout = ShardLayout(
                *vocab_metadata,
                sum(token_counts.values()),
                sequence_tokens,
                shard_sequences,
                key,
            )
            shards_per_wave = max(1, -(-layout.shards // waves))
            for first_shard in range(0, max(layout.shards, 1), shards_per_wave):
                shard_range = range(first_shard, first_shard + shards_per_wave)
                fragments = tokenized.mapInArrow(
                    lambda batches: (
                        _split_at_sequence_boundaries(
                            chunk, partition_offsets, layout, shard_range
                        )
                        for chunk in rechunk_batches(batches, "ids")
                    ),
                    f"shard long, slot long, place long, doc_id {id_type}, ids binary",
                )
                fragments.groupBy("shard").applyInArrow(
                    lambda shard_fragments: _write_shard(
                        shard_fragments, layout, folder
                    ),
                    "slot long, shard long, byte_offset long, sequence long, n_tokens long, "
                    f"doc_ids array<{id_type}>, sha256 string",
                ).write.parquet(f"{folder}/index", mode="append")
        files.create_text_file(
            spark, f"{folder}/{LAYOUT_FILE}", json.dumps(asdict(layout), indent=2)
        )
        return cls(spark, folder, layout)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenShards":
        layout = ShardLayout(
            **json.loads(files.read_text(spark, f"{folder}/{LAYOUT_FILE}"))
        )
        return cls(spark, files.qualify_path(spark, folder), layout)

    def index(self) -> DataFrame:
        """Return one row per ``slot`` with its ``shard``, ``byte_offset``, unshuffled ``sequence`` number,
        ``n_tokens`` excluding padding, source ``doc_ids`` and ``sha256`` checksum."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def read(self, from_slot: int = 0) -> DataFrame:
        """Read each ``slot`` and its token ``ids``, starting at ``from_slot``. Earlier bytes are not read."""
        layout, folder = self.layout, self.folder

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                first_slot = max(from_slot, shard * layout.shard_sequences)
                with open_seekable(f"{folder}/{shard_name(shard)}") as shard_file:
                    shard_file.seek(first_slot % layout.shard_sequences * layout.stride)
                    ids = np.frombuffer(shard_file.read(), layout.dtype).astype(
                        np.int32
                    )
                n_sequences = len(ids) // layout.sequence_tokens
                sequences = to_list_array(ids, [layout.sequence_tokens] * n_sequences)
                yield pa.record_batch(
                    {"slot": first_slot + np.arange(n_sequences), "ids": sequences}
                )

        first_shard = (
            from_slot // layout.shard_sequences
            if from_slot < layout.sequences
            else layout.shards
        )
        return self.spark.range(first_shard, layout.shards).mapInArrow(
            read_shards, "slot long, ids array<int>"
        )
