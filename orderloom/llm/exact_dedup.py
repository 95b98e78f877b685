"""Exact deduplication with an extendible hash index on shared storage, using only built-in Spark functions.

Based on Fagin, Nievergelt, Pippenger and Strong, "Extendible hashing", 1979. A text's key is a 64-bit hash, and a
bucket is the range of keys that share a bit prefix. An oversized bucket is split on the next bit. The directory
has a slot for every prefix at the maximum bucket depth, so it doubles whenever the deepest bucket splits.

Each bucket is processed by one task, which chains colliding texts by comparing their bytes; hashes alone never
determine equality. Splitting cannot separate duplicates of one text, so a bucket skewed by duplicates gets
overflow pages. Each page is processed independently, and only one copy per page takes part in the merge.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.llm.frames import (
    broadcast_if_small,
    join_one_document_per_key,
    string_or_empty,
    exclude_keys,
    workspace,
)
from orderloom.operators.frames import collect_scalar
from orderloom.sources.scratch import Workspace, create_scratch_folder

# Caps the broadcast directory at about a million slots. Beyond that, buckets grow instead of splitting.
MAX_DEPTH = 20
BUCKET_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 32

TextHash = Callable[[Column], Column]


def _directory_slot(depth: int) -> Column:
    """Return the key's top ``depth`` bits prefixed with a 1 bit, so that range n has children 2n and 2n + 1."""
    return (
        F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")
    ) + 2**depth


def _hash_documents(docs: DataFrame, text_hash: TextHash) -> DataFrame:
    text = string_or_empty("text")
    return docs.select(
        "doc_id",
        text.cast("binary").alias("text"),
        text_hash(text).cast("long").alias("key"),
    )


def _split_buckets(
    hashed_docs: DataFrame, bucket_bytes: int, scratch: Workspace
) -> DataFrame:
    """Return every non-empty ``bucket`` with its local ``depth`` and its number of ``pages``.

    One aggregation computes the load of every range at every depth, so any number of splits takes a single pass.
    """
    row_bytes = F.octet_length("text") + ROW_OVERHEAD_BYTES
    sums = [F.sum(name).alias(name) for name in ("keys", "load", "volume")]
    key_stats = hashed_docs.groupBy("key").agg(
        F.lit(1).alias("keys"),
        F.max(row_bytes).alias("load"),
        F.sum(row_bytes).alias("volume"),
    )
    slot_stats = scratch.write(
        key_stats.groupBy(_directory_slot(MAX_DEPTH).alias("slot")).agg(*sums)
    )
    capacity = max(
        bucket_bytes,
        (collect_scalar(slot_stats, F.sum("volume")) or 0) >> (MAX_DEPTH - 1),
    )

    ranges = (
        slot_stats.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH)))
        )
        .groupBy(
            "depth", F.expr(f"shiftright(slot, {MAX_DEPTH} - depth)").alias("bucket")
        )
        .agg(*sums)
    )
    needs_split = (
        (F.col("load") > capacity) & (F.col("keys") > 1) & (F.col("depth") < MAX_DEPTH)
    )
    children = ranges.where(needs_split).select(
        F.explode(F.array(F.col("bucket") * 2, F.col("bucket") * 2 + 1))
    )
    reachable = children.union(hashed_docs.sparkSession.range(1, 2)).toDF("bucket")
    num_pages = F.ceil(F.col("volume") / (2 * capacity))
    return scratch.write(
        ranges.where(~needs_split)
        .join(reachable, "bucket")
        .select("bucket", "depth", num_pages.alias("pages"))
    )


def _build_bucket_directory(buckets: DataFrame) -> DataFrame:
    """Return one row per ``slot``. A bucket k levels above the deepest bucket is referenced by 2**k slots."""
    depth_diff = f"{collect_scalar(buckets, F.max('depth')) or 0} - depth"
    slots = F.expr(
        f"sequence(shiftleft(bucket, {depth_diff}), shiftleft(bucket + 1, {depth_diff}) - 1)"
    )
    return buckets.withColumn("slot", F.explode(slots))


def _route_to_buckets(
    hashed_docs: DataFrame, directory: DataFrame, how: str = "inner"
) -> DataFrame:
    global_depth = collect_scalar(directory, F.max("depth")) or 0
    return hashed_docs.withColumn("slot", _directory_slot(global_depth)).join(
        F.broadcast(directory.drop("depth")), "slot", how
    )


def _build_collision_chains(routed_docs: DataFrame) -> DataFrame:
    """Group duplicates per page. ``link`` is a text's position in its key's chain; ``head`` flags one copy per text.

    Duplicates may have identical or null ids, so the input partition id is included in the hash that picks the page.
    """
    chain_keys = ["bucket", "page", "key"]
    group_window = Window.partitionBy(*chain_keys, "link").orderBy(
        F.desc_nulls_last("doc_id")
    )
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        routed_docs.withColumn(
            "page", F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), "pages")
        )
        .repartition("bucket", "page")
        .withColumn(
            "link", F.dense_rank().over(Window.partitionBy(*chain_keys).orderBy("text"))
        )
        .withColumns(
            {
                "text_sha256": F.sha2("text", 256),
                "text": F.when(F.col("pages") > 1, F.col("text")),
            }
        )
        .select(
            *chain_keys,
            "link",
            "doc_id",
            "text_sha256",
            "text",
            (F.row_number().over(group_window) == 1).alias("head"),
            F.max("doc_id").over(full_group_window).alias("page_keep_id"),
            F.count("*").over(full_group_window).alias("page_group_size"),
        )
        .withColumn("text", F.when(F.col("head"), F.col("text")))
    )


def _merge_overflow(pages: DataFrame, scratch: Workspace) -> DataFrame:
    join_keys = ["key", "page", "link"]
    text_window = Window.partitionBy("key", "text")
    merged = pages.where(F.col("text").isNotNull()).select(
        *join_keys,
        F.max(F.struct(F.col("page_keep_id").alias("id"), "page"))
        .over(text_window)
        .alias("keep"),
        F.sum("page_group_size").over(text_window).alias("group_size"),
    )
    return pages.join(
        broadcast_if_small(scratch.write(merged)), join_keys, "left"
    ).select(
        "bucket",
        "key",
        "doc_id",
        F.coalesce("keep.id", "page_keep_id").alias("keep_id"),
        F.coalesce("group_size", "page_group_size").alias("group_size"),
        (F.col("head") & (F.col("page") == F.coalesce("keep.page", "page"))).alias(
            "kept"
        ),
        "text_sha256",
    )


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored as the Parquet tables ``directory`` and ``entries`` in a folder all executors can access."""

    spark: SparkSession
    folder: str
    text_hash: TextHash = F.xxhash64

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        text_hash: TextHash = F.xxhash64,
    ) -> "HashIndex":
        """Index ``doc_id`` and ``text``. Without a folder, the index lasts as long as the application."""
        spark = docs.sparkSession
        index = cls(spark, folder or create_scratch_folder(spark).path, text_hash)
        hashed_docs = _hash_documents(docs, text_hash)
        with workspace(spark) as scratch:
            _build_bucket_directory(
                _split_buckets(hashed_docs, bucket_bytes, scratch)
            ).write.parquet(f"{index.folder}/directory")
            entries = _merge_overflow(
                scratch.write(
                    _build_collision_chains(
                        _route_to_buckets(hashed_docs, index.directory())
                    )
                ),
                scratch,
            )
            entries.sortWithinPartitions("bucket", "key").write.parquet(
                f"{index.folder}/entries"
            )
        return index

    def directory(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/directory")

    def entries(self) -> DataFrame:
        """Return one row per input row: ``bucket``, ``key``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
        ``text_sha256``.

        Texts are compared byte for byte, with null treated as empty. Exactly one row per text is ``kept``: the one
        with the largest id, where null sorts lowest. Identical rows each count towards ``group_size``.
        """
        return self.spark.read.parquet(f"{self.folder}/entries")

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up a new batch, returning each ``doc_id``, whether its text is ``known``, and any matching ``keep_id``.

        The index does not store texts, so this compares SHA-256 digests within a chain instead of raw bytes.
        """
        routed_docs = _route_to_buckets(
            _hash_documents(docs, self.text_hash), self.directory(), "left"
        )
        joined = routed_docs.withColumn("text_sha256", F.sha2("text", 256)).join(
            self.entries().where("kept").drop("doc_id"),
            ["bucket", "key", "text_sha256"],
            "left",
        )
        return joined.select(
            "doc_id", F.col("kept").isNotNull().alias("known"), "keep_id"
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row that ``HashIndex.entries`` selects, with all its columns."""
    duplicates = HashIndex.build(docs).entries().where(F.col("group_size") > 1)
    duplicates = duplicates.select(
        F.struct("doc_id", "text_sha256").alias("key"), "kept"
    )
    key = F.struct("doc_id", F.sha2(string_or_empty("text"), 256).alias("text_sha256"))
    return exclude_keys(docs, key, duplicates).union(
        join_one_document_per_key(docs, key, duplicates.where("kept")).select("row.*")
    )
