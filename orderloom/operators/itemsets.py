"""Mine frequent itemsets by extending them one item at a time.

Each frequent itemset tracks the groups that contain it (Zaki, "Scalable Algorithms for Association Mining", 2000)
and is extended only by a more frequent item that forms a frequent pair with its last item. Groups are never collected
into one row or expanded into their subsets, so a single very large group does not cause a combinatorial explosion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.operators.overlap import (
    MAX_SMALL_GROUP_SIZE,
    OverlapThreshold,
    find_overlapping_pairs,
    filter_by_key_count,
)
from orderloom.sources.scratch import Workspace, materialize


def _grow(
    occurrences: DataFrame, memberships: DataFrame, extensions: DataFrame
) -> DataFrame:
    """Extend each itemset, within each group that contains it, by every group member allowed by ``extensions``.

    Small groups generate candidates from their members. Large groups use the extensions, which are the shorter list.
    """
    occurrences = occurrences.withColumn("last", F.element_at("items", -1))
    is_small_group = F.col("size") <= MAX_SMALL_GROUP_SIZE
    extended = [
        occurrences.where(is_small_group)
        .join(memberships, "group")
        .join(extensions, ["last", "item"], "left_semi"),
        occurrences.where(~is_small_group)
        .join(extensions, "last")
        .join(memberships, ["group", "item"], "left_semi"),
    ]
    return union_all(extended).select(
        F.array_append("items", F.col("item")).alias("items"), "group", "size"
    )


def find_frequent_itemsets(memberships: DataFrame, min_support_count: int) -> DataFrame:
    """Return all sets of two or more ``items`` whose ``count`` of containing groups is at least ``min_support_count``.

    ``memberships`` has one row per ``item`` and ``group``, and is scanned more than once.
    """
    frequent_pairs = materialize(
        find_overlapping_pairs(
            memberships, OverlapThreshold(min_shared=min_support_count)
        )
    )
    extensions = frequent_pairs.selectExpr("item_a AS last", "item_b AS item")
    paired_items = frequent_pairs.select(
        F.explode(F.array("item_a", "item_b")).alias("item")
    ).distinct()
    pruned_memberships = memberships.join(materialize(paired_items), "item")
    memberships_with_size = materialize(
        filter_by_key_count(pruned_memberships, "group", "size", at_least=3)
    )
    memberships = memberships_with_size.drop("size")

    levels = [
        frequent_pairs.selectExpr("array(item_a, item_b) AS items", "shared AS count")
    ]
    occurrences = _grow(
        memberships_with_size.selectExpr("array(item) AS items", "group", "size"),
        memberships,
        extensions,
    )
    with Workspace(memberships.sparkSession) as workspace:
        previous_candidates = []
        while not levels[-1].isEmpty():
            candidates = workspace.write(_grow(occurrences, memberships, extensions))
            workspace.release(*previous_candidates)
            levels.append(
                materialize(
                    candidates.groupBy("items")
                    .count()
                    .where(F.col("count") >= min_support_count)
                )
            )
            occurrences, previous_candidates = candidates.join(
                levels[-1], "items", "left_semi"
            ), [candidates]
    return union_all(levels)
