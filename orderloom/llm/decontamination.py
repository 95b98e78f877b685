"""Detect benchmark passages in training documents using a distributed positional inverted index.

The index is partitioned by document: every few megabytes of text form a segment with its own posting lists.
This bounds list size even for frequent words, and building the index needs no shuffle. A search reads only the
posting lists of the benchmark's words. In each segment it shifts the list of a window's rarest word by that word's
offset, then intersects the result with the shifted lists of the other words in ascending order of frequency.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.llm.frames import (
    document_key,
    string_or_empty,
    get_column_type,
    exclude_keys,
    workspace,
)
from orderloom.llm.postings import (
    DOCUMENTS_TERM,
    NO_TERM,
    Windows,
    build_inverted_index,
    search_segment,
)
from orderloom.llm.words import rechunk_batches
from orderloom.operators.frames import collect_scalar, union_all
from orderloom.operators.ordered import OrderedRows
from orderloom.sources.files import PARQUET_OPTIONS
from orderloom.sources.scratch import Workspace, materialize

WINDOW_WORDS = 10
SEGMENT_BYTES = 8 << 20
BLOCK_BYTES = 2 << 20


def _iter_item_blocks(
    items: DataFrame, block_bytes: int, scratch: Workspace
) -> Iterator[pa.Table]:
    """Yield the distinct items in blocks that exceed ``block_bytes`` by at most one item."""
    distinct_items = items.select(
        "item_id", string_or_empty("text").alias("text")
    ).distinct()
    item_bytes = F.octet_length("text") + 1
    ordered = OrderedRows.sort(
        distinct_items.withColumn("turn", F.xxhash64("item_id", "text")), ["turn"]
    )
    block = F.floor((F.col("so_far") - item_bytes) / block_bytes)
    items_with_block = scratch.write(
        ordered.with_running_sum("so_far", item_bytes).rows.withColumn("block", block)
    )
    for block_id in range((collect_scalar(items_with_block, F.max("block")) or 0) + 1):
        yield items_with_block.where(F.col("block") == block_id).select(
            "item_id", "text"
        ).toArrow()


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index of ``segment``, ``term`` and ``positions``, stored as Parquet and reusable across benchmarks."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment_id = TaskContext.get().partitionId() << 32
            for segment_id, chunk in enumerate(
                rechunk_batches(batches, "text", segment_bytes), first_segment_id
            ):
                yield build_inverted_index(segment_id, chunk)

        keyed_docs = docs.select(
            document_key().alias("key"), string_or_empty("text").alias("text")
        )
        documents_type = (
            f"array<struct<key: {get_column_type(keyed_docs, 'key')}, n_words: long>>"
        )
        postings = keyed_docs.mapInArrow(
            index_partition,
            f"segment long, term string, positions array<int>, documents {documents_type}",
        )
        # Terms and positions rarely repeat within a segment, so dictionary encoding would only add overhead.
        writer = postings.write.options(**PARQUET_OPTIONS).option(
            "parquet.enable.dictionary", "false"
        )
        writer.parquet(f"{folder}/postings", compression="zstd")
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        return cls(spark.read.parquet(f"{folder}/postings"))

    def documents(self) -> DataFrame:
        """Return the ``key`` and ``n_words`` of every indexed row. Null text has zero words."""
        return self.postings.select(F.inline("documents"))

    def search(
        self,
        items: DataFrame,
        window_words: int = WINDOW_WORDS,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Find the passages that documents share with ``items`` (``item_id``, ``text``).

        A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches where
        a document has its words in order with at most ``slop`` intervening words, so 0 requires an exact phrase.
        Overlapping matches from one item are merged into a passage: ``key``, ``doc_id``, ``item_id``, ``first_word``
        and ``last_word`` (zero-based), and the smallest ``gap`` among its matches. Items without words match nothing.

        Items are sent to the tasks in blocks of ``block_bytes``, with one index scan per block.
        """
        with workspace(self.postings.sparkSession) as scratch:
            block_matches = [
                scratch.write(
                    self._search_block(
                        Windows.cut(block, window_words),
                        slop,
                        get_column_type(items, "item_id"),
                    )
                )
                for block in _iter_item_blocks(items, block_bytes, scratch)
            ]
            return materialize(
                union_all(block_matches).distinct().select("*", "key.doc_id")
            )

    def _search_block(self, windows: Windows, slop: int, item_type: str) -> DataFrame:
        terms = pa.concat_arrays([pa.array([DOCUMENTS_TERM]), windows.vocabulary])
        query_terms = pa.table(
            {"term": terms, "term_id": np.arange(NO_TERM, len(windows.vocabulary))}
        )
        posting_lists = self.postings.join(
            F.broadcast(self.postings.sparkSession.createDataFrame(query_terms)), "term"
        )
        key_type = get_column_type(self.documents(), "key")
        return (
            posting_lists.drop("term")
            .groupBy("segment")
            .applyInArrow(
                lambda segment_postings: search_segment(
                    segment_postings, windows, slop
                ),
                f"key {key_type}, item_id {item_type}, first_word long, last_word long, gap long",
            )
        )


def detect_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each input row.

    ``n_hit`` counts the words inside any passage that ``PositionalIndex.search`` finds, and ``item_ids`` lists the
    sorted, distinct ids of the matching items. An item with a null id counts towards ``n_hit`` but is not listed.
    """
    with workspace(docs.sparkSession) as scratch:
        index = PositionalIndex.build(docs, scratch.folder())
        preceding_window = (
            Window.partitionBy("key")
            .orderBy("first_word")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        covered_end = F.greatest(
            F.col("first_word") - 1, F.max("last_word").over(preceding_window)
        )
        hits = scratch.write(
            index.search(items, window_words, slop)
            .withColumn(
                "new_words", F.greatest(F.col("last_word") - covered_end, F.lit(0))
            )
            .groupBy("key")
            .agg(
                F.sum("new_words").alias("n_hit"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
        )
        report = (
            index.documents()
            .join(hits, "key", "left")
            .select(
                "key",
                "key.doc_id",
                "n_words",
                F.zeroifnull("n_hit").alias("n_hit"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                F.col("n_hit").isNotNull().alias("contaminated"),
            )
        )
        return materialize(report)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` that match any window of any item, preserving all columns."""
    return exclude_keys(
        docs,
        document_key(),
        detect_contamination(docs, items, window_words, slop).where("contaminated"),
    )
