"""Exact Jaccard similarity self-join on word shingles, using set relations to prune comparisons.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join", 2017.

1. Identical shingle sets are deduplicated, and likely near-duplicates are grouped into a *family*.
2. *Index-level skipping.* The prefix index has one entry per shingle and family, so near-duplicates do not inflate
   the posting lists. Lists are scanned in blocks with a positional filter to produce candidate family pairs.
3. *Answer-level skipping.* Texts are fetched only for candidate families and batched into *packs* of bounded size.
   For each pair of packs, the leader sets are compared and all other results are derived from that comparison.

Families, packs and shingle counts affect performance only, never the result. Shingles are compared by 54-bit hash
and length, and whole sets by 128-bit digest.

Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width yields one shingle.
A text that is null or has no words yields the empty set, which never matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import find_run_starts
from orderloom.llm.frames import (
    broadcast_if_small,
    document_key,
    join_lookup,
    join_one_document_per_key,
    string_or_empty,
    get_column_type,
    exclude_keys,
    workspace,
)
from orderloom.llm.shingles import (
    NUM_COUNTERS,
    Pack,
    count_shared_shingles,
    build_index_entries,
    build_set_profiles,
    scan_posting_lists,
    build_shingle_sets,
    build_spanning_stars,
)
from orderloom.llm.words import rechunk_batches
from orderloom.operators.components import connected_components
from orderloom.operators.frames import collect_scalar
from orderloom.sources.scratch import Workspace, materialize

ENTRIES_PER_SCAN = 250_000
PACK_SHINGLES = 1 << 18
PACK_FIELDS = [field.name for field in fields(Pack)]
# Sentinel ``part`` for the sets in a family that are not yet known to be connected to each other.
LOOSE = -1


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key().alias("key"), string_or_empty("text").alias("text")
    )


def _alias_pair_side(df: DataFrame, side: str) -> DataFrame:
    """Rename ``family`` to ``side`` (``a`` or ``b``) and prefix all other columns with it."""
    return df.toDF(
        *[side if name == "family" else f"{side}_{name}" for name in df.columns]
    )


def _compute_bucket_count(
    df: DataFrame, row_size: Column, target_bucket_size: int
) -> int:
    """Return a hash bucket count that bounds the bucket size and gives each task several buckets."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        (collect_scalar(df, F.sum(row_size)) or 0) // target_bucket_size,
        4 * num_partitions,
    )


def _get_family_members(
    sets: DataFrame, pairs: DataFrame, work: Workspace
) -> DataFrame:
    families = work.write(
        pairs.select(F.explode(F.array("a", "b")).alias("family")).distinct()
    )
    return join_lookup(sets, families, ["family"], spread_by="set_id")


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents (``doc_id``, ``text``) whose shingle sets have Jaccard similarity of at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    pack_sets: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Assign each document to a connected component of the similarity graph.

        Returns one row per input row: ``key``, ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and
        ``first``. ``component_id`` is the smallest ID in the component, ignoring nulls. ``first`` flags the document
        with that ID and any duplicates of its row. Duplicate rows each count towards the component size.
        """
        with workspace(docs.sparkSession) as work:
            profiles, sets, pairs, members = self._candidates(docs, work)
            initial_edges, members = self._settle_crowds(pairs, members, work)
            star_edges = self._compare(
                *self._open_meetings(pairs, members, work), stars_only=True
            )
            labels = connected_components(
                sets.select("set_id"), star_edges.union(initial_edges)
            ).toDF("set_id", "label", "sets")
            duplicate_sets = work.write(
                sets.join(labels, "set_id").where(
                    (F.col("sets") > 1) | (F.col("rows") > 1)
                )
            )
            totals = duplicate_sets.groupBy("label").agg(
                F.min("least").alias("least"), F.sum("rows").alias("rows")
            )
            component_lookup = join_lookup(
                duplicate_sets.select("digest", "label"),
                work.write(totals),
                ["label"],
                spread_by="digest",
            )
            labeled_docs = join_lookup(
                profiles.drop("prefix"),
                work.write(component_lookup),
                ["digest"],
                spread_by="key",
                how="left",
            )
            canonical_key = F.coalesce("least.key", "key")
            return materialize(
                labeled_docs.select(
                    "key",
                    "key.doc_id",
                    F.col("size").alias("n_shingles"),
                    canonical_key["doc_id"].alias("component_id"),
                    F.coalesce("rows", F.lit(1)).alias("component_size"),
                    (canonical_key == F.col("key")).alias("first"),
                )
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets and the document-to-set mapping.

        The pairs have columns ``a``, ``b``, ``common`` and ``union``. The mapping has ``doc_id`` and ``set_id`` for
        each row with at least one word. Documents that share a set all match each other.
        """
        with workspace(docs.sparkSession) as work:
            profiles, sets, pairs, members = self._candidates(docs, work)
            matches = self._compare(
                *self._open_meetings(pairs, members, work), stars_only=False
            )
            doc_to_set = join_lookup(
                profiles, sets.select("digest", "set_id"), ["digest"], spread_by="key"
            )
            return materialize(matches), materialize(
                doc_to_set.select("key.doc_id", "set_id")
            )

    def keep_one_per_component(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one full row per component, choosing the smallest ID. Rows without words are all kept."""
        duplicates = self.components(docs).where(F.col("component_size") > 1)
        key = document_key()
        canonical_docs = join_one_document_per_key(
            docs, key, materialize(duplicates.where("first").select("key").distinct())
        )
        return exclude_keys(docs, key, duplicates).union(canonical_docs.select("row.*"))

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _commonness(self, docs: DataFrame, work: Workspace) -> np.ndarray:
        """Return each hash counter's shingle frequency relative to the average, quantized on a base-8 log scale."""
        width = self.shingle_words

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                count_shared_shingles(build_shingle_sets(chunk["text"], width))
                for chunk in rechunk_batches(batches, "text")
            )

        partial_counts = (
            _select_keyed_texts(docs)
            .drop("key")
            .mapInArrow(count_shingles, "counter long, sets long")
        )
        counters = work.write(
            partial_counts.groupBy("counter").agg(F.sum("sets").alias("sets"))
        )
        average = (collect_scalar(counters, F.sum("sets")) or 0) / NUM_COUNTERS
        level = (
            F.floor(F.log(8.0, 2 * F.col("sets") / (1 + average)))
            .cast("byte")
            .alias("level")
        )
        frequent_counters = (
            counters.select(F.col("counter").cast("int"), level)
            .where(F.col("level") > 0)
            .toArrow()
        )
        frequency_levels = np.zeros(NUM_COUNTERS, np.uint8)
        frequency_levels[frequent_counters["counter"].to_numpy()] = frequent_counters[
            "level"
        ].to_numpy()
        return frequency_levels

    def _profiles(self, docs: DataFrame, work: Workspace) -> DataFrame:
        width = self.shingle_words
        threshold = self._fraction
        frequency_levels = self._commonness(docs, work)

        def build_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rechunk_batches(batches, "text"):
                sets = build_shingle_sets(chunk["text"], width)
                yield pa.record_batch(
                    {
                        "key": chunk["key"],
                        **build_set_profiles(sets, frequency_levels, threshold),
                    }
                )

        texts = _select_keyed_texts(docs)
        schema = f"key {get_column_type(texts, 'key')}, digest binary, size long, prefix array<long>, family long"
        return work.write(texts.mapInArrow(build_profiles, schema))

    def _family_pairs(self, profiles: DataFrame) -> DataFrame:
        threshold = self._fraction
        entries = profiles.select("prefix", "family", "size").mapInArrow(
            lambda batches: (
                build_index_entries(batch, threshold) for batch in batches
            ),
            "shingle long, family long, size long, reach long",
        )
        num_buckets = _compute_bucket_count(
            profiles, F.size("prefix"), ENTRIES_PER_SCAN
        )
        return (
            entries.withColumn("scan", F.col("shingle") % num_buckets)
            .groupBy("scan")
            .applyInArrow(
                lambda postings: scan_posting_lists(postings, threshold),
                "a long, b long, lists long, needed long",
            )
            .groupBy("a", "b")
            .agg((F.sum("lists") >= F.min("needed")).alias("witnessed"))
            .where("witnessed")
            .drop("witnessed")
        )

    def _candidates(
        self, docs: DataFrame, work: Workspace
    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Return the document profiles, distinct sets, candidate family pairs and those families' member sets."""
        profiles = self._profiles(docs, work)
        non_empty = profiles.where(F.col("size") > 0)
        nulls_last = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
        sets = work.write(
            non_empty.groupBy("digest", "size", "family")
            .agg(F.min(nulls_last).alias("least"), F.count("*").alias("rows"))
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        multi_set_families = sets.groupBy("family").count().where(F.col("count") > 1)
        pairs = work.write(
            self._family_pairs(non_empty).union(
                multi_set_families.select("family", "family")
            )
        )
        member_keys = work.write(
            _get_family_members(sets, pairs, work).select(
                "least.key", "set_id", "family", "size"
            )
        )
        member_docs = join_one_document_per_key(
            docs.select("doc_id", "text"), document_key(), member_keys
        )
        members = work.write(member_docs.select("set_id", "family", "size", "row.text"))
        return (
            profiles,
            sets,
            pairs,
            members.withColumn("part", F.lit(LOOSE).cast("long")),
        )

    def _parts(self, members: DataFrame, work: Workspace) -> DataFrame:
        """Compute how many ``packs`` each ``family`` and ``part`` needs to limit the sets and shingles per pack."""
        pack_fraction = F.greatest(
            F.col("size") / PACK_SHINGLES, F.lit(1 / self.pack_sets)
        )
        num_packs = F.least(F.ceil(F.sum(pack_fraction)), F.count("*"))
        return work.write(
            members.groupBy("family", "part").agg(num_packs.alias("packs"))
        )

    def _packs(
        self, members: DataFrame, parts: DataFrame, work: Workspace
    ) -> DataFrame:
        """Build one row per pack. Most packs are tiny, so they are hashed into buckets and built in bulk."""
        width = self.shingle_words
        pack_key = ["family", "part", "pack"]

        def build_packs(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([(name, "ascending") for name in pack_key])
            sets = [
                shingles
                for chunk in rechunk_batches(rows.to_batches(), "text")
                for shingles in build_shingle_sets(chunk["text"], width)
            ]
            set_ids = rows["set_id"].to_numpy()
            starts = find_run_starts(*(rows[name].to_numpy() for name in pack_key))
            packs = [
                vars(Pack.of(set_ids[start:end], sets[start:end]))
                for start, end in pairwise([*starts, len(rows)])
            ]
            pack_structs = pa.array(
                packs, pa.struct(dict.fromkeys(PACK_FIELDS, pa.list_(pa.int64())))
            )
            return (
                rows.select(pack_key).take(starts).append_column("sets", pack_structs)
            )

        bucket = F.pmod(
            F.xxhash64(*pack_key),
            F.lit(_compute_bucket_count(members, F.col("size"), PACK_SHINGLES)),
        )
        assigned = join_lookup(members, parts, ["family", "part"], spread_by="set_id")
        assigned = assigned.withColumn("pack", F.pmod(F.xxhash64("set_id"), "packs"))
        by_bucket = assigned.withColumn("share", bucket).groupBy("share")
        fields_ddl = ", ".join(f"{name}: array<long>" for name in PACK_FIELDS)
        return work.write(
            by_bucket.applyInArrow(
                build_packs,
                f"family long, part long, pack long, sets struct<{fields_ddl}>",
            )
        )

    def _compare(
        self, pack_pairs: DataFrame, packs: DataFrame, stars_only: bool
    ) -> DataFrame:
        """Return the matches for each pack pair or, with ``stars_only``, just enough edges to preserve connectivity."""
        threshold = self._fraction
        columns = ["a", "b"] if stars_only else ["a", "b", "common", "union"]

        def compare_packs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in zip(*batch.columns):
                    left, right = (
                        Pack(*(sets[name].values.to_numpy() for name in PACK_FIELDS))
                        for sets in pair
                    )
                    if len(matches := left.links(right, threshold)):
                        yield pa.record_batch(
                            list(
                                (
                                    build_spanning_stars(matches)
                                    if stars_only
                                    else matches
                                ).T
                            ),
                            columns,
                        )

        for side in "ab":
            pack_pairs = pack_pairs.join(
                _alias_pair_side(packs, side), [side, f"{side}_part", f"{side}_pack"]
            )
        return pack_pairs.select("a_sets", "b_sets").mapInArrow(
            compare_packs, ", ".join(f"`{name}` long" for name in columns)
        )

    def _open_meetings(
        self, pairs: DataFrame, members: DataFrame, work: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the candidate pack pairs not yet known to be connected, along with the packs."""
        parts = self._parts(members, work)
        pack_pairs = (
            pairs.join(_alias_pair_side(parts, "a"), "a")
            .join(_alias_pair_side(parts, "b"), "b")
            .where((F.col("a_part") != F.col("b_part")) | (F.col("a_part") == LOOSE))
            .withColumn("a_pack", F.explode(F.sequence(F.lit(0), F.col("a_packs") - 1)))
            .repartition("a", "b", "a_pack")
            .withColumn("b_pack", F.explode(F.sequence(F.lit(0), F.col("b_packs") - 1)))
            .where(F.array("a", "a_part", "a_pack") <= F.array("b", "b_part", "b_pack"))
        )
        return pack_pairs, self._packs(members, parts, work)

    def _settle_crowds(
        self, pairs: DataFrame, members: DataFrame, work: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Pre-cluster families that span multiple packs, using a linear number of pack comparisons.

        Each pack is compared with itself and its parent in a binary tree, and the first packs of paired families are
        compared with each other. Returns the edges found and the members, with each large component assigned its own
        ``part`` so that further comparisons within it are skipped.
        """
        parts = self._parts(members, work)
        multi_pack_pairs = work.write(
            pairs.join(_alias_pair_side(parts, "a"), "a")
            .join(_alias_pair_side(parts, "b"), "b")
            .where(F.greatest("a_packs", "b_packs") > 1)
        )
        if multi_pack_pairs.isEmpty():
            return multi_pack_pairs.select("a", "b"), members
        pair_members = _get_family_members(members, multi_pack_pairs, work)
        last_pack = F.when(F.col("a") == F.col("b"), F.col("b_packs") - 1).otherwise(0)
        pack_pairs = multi_pack_pairs.withColumn(
            "b_pack", F.explode(F.sequence(F.lit(0), last_pack))
        ).withColumn(
            "a_pack",
            F.explode(F.array_distinct(F.array("b_pack", F.shiftright("b_pack", 1)))),
        )
        star_edges = self._compare(
            pack_pairs, self._packs(pair_members, parts, work), stars_only=True
        )
        components = work.write(
            connected_components(pair_members.select("set_id"), star_edges)
        )
        large_components = (
            components.where(F.col("size") > max(1, self.pack_sets // 16))
            .drop("size")
            .toDF("set_id", "part")
        )
        regrouped = (
            members.drop("part")
            .join(broadcast_if_small(large_components), "set_id", "left")
            .fillna({"part": LOOSE})
        )
        return components.select("component", "node"), regrouped
