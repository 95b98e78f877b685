"""Co-occurrence graph of items that share groups, with node degrees and PageRank.

A group of n items implies n * (n - 1) edges, so only small groups are expanded into edges. Large groups stay
as membership lists: scores propagate through a per-group sum, and degrees are derived from member counts.
"""

from dataclasses import dataclass
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.fingerprints import FINGERPRINT_COLUMNS, build_fingerprint_aggs
from orderloom.operators.frames import union_all
from orderloom.operators.overlap import (
    MAX_SMALL_GROUP_SIZE,
    join_in_blocks,
    filter_by_key_count,
)
from orderloom.operators.tasks import compute_task_count
from orderloom.sources.scratch import Workspace, materialize

# Number of largest groups that get a bit in ``mask``. The largest group gets the lowest bit.
MASK_BITS = 63
TILES_PER_CORE = 2


def _with_group_bits(large_groups: DataFrame) -> DataFrame:
    largest_first = [F.desc("size"), F.desc("group")]
    top_groups = (
        large_groups.select("group", "size")
        .distinct()
        .orderBy(largest_first)
        .limit(MASK_BITS)
    )
    ranked = top_groups.select(
        "group", F.row_number().over(Window.orderBy(largest_first)).alias("rank")
    )
    group_bits = ranked.selectExpr("group", "shiftleft(1L, rank - 1) AS bit")
    return large_groups.join(F.broadcast(group_bits), "group", "left").fillna(
        {"bit": 0}
    )


def _count_neighbors_outside_largest_group(class_groups: DataFrame) -> DataFrame:
    """Count, per equivalence class (``circle``), the items that share a large group with it but not its largest.

    A pair of classes is counted in its largest shared group. If that group has a bit, the bitmasks identify it
    directly, so matches can be summed as they are. Only matches in groups without a bit need deduplication.
    """
    probe = class_groups.where("group != widest").select(
        "circle", "group", "bit", "mask", "widest"
    )
    candidates = class_groups.selectExpr(
        "circle AS other", "group", "mask AS other_mask", "items AS count"
    )
    has_bit = F.col("bit") != 0
    no_larger_shared_group = F.expr("mask & other_mask & (bit - 1) = 0")
    masked_matches = join_in_blocks(probe.where(has_bit), candidates, "other").where(
        no_larger_shared_group
    )
    unmasked_matches = (
        join_in_blocks(probe.where(~has_bit), candidates, "other")
        .where(no_larger_shared_group)
        .select("circle", "widest", "other", "count")
        .distinct()
        .join(
            class_groups.selectExpr("group AS widest", "circle AS other"),
            ["widest", "other"],
            "left_anti",
        )
    )
    return (
        union_all([masked_matches, unmasked_matches])
        .groupBy("circle")
        .agg(F.sum("count").alias("count"))
    )


def _filter_pairs_with_shared_group(
    pairs: DataFrame, class_groups: DataFrame
) -> DataFrame:
    """Keep the equivalence class pairs (``a``, ``b``) that share a group, by looking up each group of ``a``."""
    groups_a, groups_b = (
        class_groups.select(F.col("circle").alias(side), "group") for side in "ab"
    )
    return (
        pairs.distinct()
        .join(groups_a, "a")
        .join(groups_b, ["b", "group"], "left_semi")
        .select("a", "b")
        .distinct()
    )


@dataclass(frozen=True)
class _Grid:
    """2D edge partitioning: items are hashed into bands, and each tile holds the edges from one band to another.

    An item sends to one row of tiles and receives from one column, regardless of its degree.
    """

    edges: DataFrame
    bands: int

    @classmethod
    def of(cls, edges: DataFrame) -> "_Grid":
        num_bands = ceil(
            sqrt(TILES_PER_CORE * edges.sparkSession.sparkContext.defaultParallelism)
        )
        tiled = cls._in_tiles(
            edges, F.pmod(F.xxhash64("other"), F.lit(num_bands)), num_bands
        ).cache()
        # Materialize the cache, since the planner only uses its partitioning and ordering once it is populated.
        tiled.count()
        return cls(tiled, num_bands)

    @staticmethod
    def _in_tiles(df: DataFrame, dst_band: Column, num_bands: int) -> DataFrame:
        tile_id = F.pmod(F.xxhash64("item"), F.lit(num_bands)) * num_bands + F.col(
            "to_band"
        )
        tiled = df.withColumn("to_band", dst_band).select(
            *df.columns, tile_id.cast("int").alias("tile")
        )
        return tiled.repartitionById(num_bands**2, "tile").sortWithinPartitions(
            "item", "tile"
        )

    def with_edges(self, items: DataFrame) -> DataFrame:
        """Join rows to their outgoing edges on ``item`` without shuffling the edges."""
        all_bands = F.explode(F.sequence(F.lit(0), F.lit(self.bands - 1)))
        return self.edges.join(
            self._in_tiles(items, all_bands, self.bands).hint("merge"), ["item", "tile"]
        )


@dataclass(frozen=True)
class Network:
    """Graph in which the edge weight between two distinct items is the number of groups they share.

    ``edges`` holds the ``weight`` that small groups contribute from ``item`` to ``other``. ``wide`` holds the
    members of large groups, or ``None`` if there are none.
    """

    members: DataFrame
    edges: DataFrame
    wide: DataFrame | None

    @classmethod
    def of(
        cls, members: DataFrame, narrow_size: int = MAX_SMALL_GROUP_SIZE
    ) -> "Network":
        """Build the graph from one row per ``item`` and ``group``."""
        with_sizes = materialize(
            filter_by_key_count(members, "group", "size", at_least=2)
        )
        small_groups = with_sizes.where(F.col("size") <= narrow_size).select(
            "item", "group"
        )
        large_groups = with_sizes.where(F.col("size") > narrow_size)
        by_group = small_groups.repartition(compute_task_count(small_groups), "group")
        pairs = by_group.join(by_group.toDF("other", "group"), "group").where(
            "item < other"
        )
        undirected_edges = materialize(
            pairs.groupBy("item", "other").agg(F.count("*").alias("weight"))
        )
        edges = undirected_edges.union(
            undirected_edges.select("other", "item", "weight")
        )
        return cls(
            with_sizes,
            edges,
            (
                None
                if large_groups.isEmpty()
                else materialize(_with_group_bits(large_groups))
            ),
        )

    def neighbour_counts(self) -> DataFrame:
        """Return the exact degree of each ``item`` as ``neighbour_count``.

        Items in exactly the same large groups form an equivalence class (``circle``) and have the same neighbors
        in those groups. The largest group is counted from its size alone, and the others from the sizes of their
        classes, so item pairs from large groups are never materialized.
        """
        if self.wide is None:
            return self.edges.groupBy("item").agg(F.count("*").alias("neighbour_count"))

        with Workspace(self.edges.sparkSession) as workspace:
            per_item = self.wide.groupBy("item").agg(
                *build_fingerprint_aggs("group"),
                F.count("*").alias("groups"),
                F.max_by("group", F.struct("size", "group")).alias("widest"),
                F.bit_or("bit").alias("mask"),
                (F.max("size") - 1).alias("count"),
            )
            # Class keys sort by group count, so the smaller key of a pair is the cheaper one to look up.
            items = workspace.write(
                per_item.withColumn("circle", F.struct("groups", *FINGERPRINT_COLUMNS))
            )
            by_class = items.groupBy("circle", "widest", "mask")
            classes = by_class.agg(
                F.min("item").alias("item"), F.count("*").alias("items")
            )
            class_groups = workspace.write(
                self.wide.join(workspace.write(classes), "item")
            )
            other_group_counts = items.select("item", "circle").join(
                workspace.write(_count_neighbors_outside_largest_group(class_groups)),
                "circle",
            )

            src_classes = items.selectExpr("item", "circle AS own")
            dst_classes = items.selectExpr("item AS other", "circle AS theirs")
            both_have_class = F.col("own").isNotNull() & F.col("theirs").isNotNull()
            pair_cols = {
                "a": F.when(both_have_class, F.least("own", "theirs")),
                "b": F.greatest("own", "theirs"),
            }
            edges = (
                self.edges.join(src_classes, "item", "left")
                .join(dst_classes, "other", "left")
                .withColumns(pair_cols)
            )
            counted_pairs = workspace.write(
                _filter_pairs_with_shared_group(edges.select("a", "b"), class_groups)
            )
            small_group_counts = (
                edges.join(counted_pairs, ["a", "b"], "left_anti")
                .groupBy("item")
                .count()
            )
            counts = union_all(
                df.select("item", "count")
                for df in (items, other_group_counts, small_group_counts)
            )
            return materialize(
                counts.groupBy("item").agg(F.sum("count").alias("neighbour_count"))
            )

    def _spread(
        self, scores: DataFrame, grid: _Grid, score_expr: Column, workspace: Workspace
    ) -> DataFrame:
        """Run one PageRank iteration, propagating each item's score along its edges and through its large groups."""
        normalized_scores = scores.selectExpr("item", "score / strength AS rate")
        contribs = grid.with_edges(normalized_scores).selectExpr(
            "other AS item", "rate * weight AS amount", "weight"
        )
        with Workspace(scores.sparkSession) as iteration_workspace:
            if self.wide is not None:
                member_scores = self.wide.join(normalized_scores, "item")
                group_sums = iteration_workspace.write(
                    member_scores.groupBy("group").agg(F.sum("rate").alias("pool"))
                )
                contribs = contribs.union(
                    member_scores.join(group_sums, "group").selectExpr(
                        "item", "pool - rate", "size - 1"
                    )
                )
            return workspace.write(
                contribs.groupBy("item").agg(
                    score_expr.alias("score"), F.sum("weight").alias("strength")
                )
            )

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute the weighted PageRank ``score`` of each connected ``item``, starting from uniform scores.

        Edges are partitioned and sorted once, so an iteration shuffles one score and one partial sum per item and
        band. The edge cache is backed by a materialized table, so partitions lost with an executor are just reread.
        """
        grid = _Grid.of(self.edges)
        with Workspace(self.edges.sparkSession) as workspace:
            checkpoint = workspace.write(
                self.members.groupBy("item").agg(
                    F.sum(F.col("size") - 1).alias("strength")
                )
            )
            uniform_score = 1 / max(checkpoint.count(), 1)
            score_expr = (1 - damping) * uniform_score + damping * F.sum("amount")
            scores = checkpoint.withColumn("score", F.lit(uniform_score))
            for _ in range(iterations):
                scores = self._spread(scores, grid, score_expr, workspace)
                workspace.release(checkpoint)
                checkpoint = scores
            grid.edges.unpersist()
            return materialize(scores.select("item", "score"))
