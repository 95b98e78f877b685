"""Set similarity join: find items that share enough groups (e.g. products in orders) without expanding large groups.

The input has one row per ``item`` and ``group``. Small groups are self-joined directly, which produces a
bounded number of rows per member. Large groups, such as a bulk order or the guest account, are handled by
prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007): an item that must
share k groups with another can skip its k - 1 largest (the suffix) and still match on a remaining group. Suffix
groups are then looked up only for the candidate pairs. Nothing is capped and all counts are exact.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.operators.ordered import OrderedRows
from orderloom.sources.scratch import materialize

MAX_SMALL_GROUP_SIZE = 128
BLOCK_MEMBERS = 512
PAIR_COLUMNS = ["item_a", "groups_a", "item_b", "groups_b"]


def _ceil_multiply(count: Column, factor: Fraction) -> Column:
    return F.call_function(
        "div",
        count * factor.numerator + (factor.denominator - 1),
        F.lit(factor.denominator),
    )


@dataclass(frozen=True)
class OverlapThreshold:
    """Minimum shared group count and Jaccard similarity for a pair to qualify."""

    min_shared: int = 1
    min_jaccard: Fraction = Fraction(0)
    min_groups: int = 1

    def required(self, groups_a: Column, groups_b: Column) -> Column:
        """Return the number of groups two items must share, given the group count of each."""
        overlap_ratio = self.min_jaccard / (1 + self.min_jaccard)
        return F.greatest(
            F.lit(self.min_shared), _ceil_multiply(groups_a + groups_b, overlap_ratio)
        )


def filter_by_key_count(
    df: DataFrame, key: str, count_col: str, at_least: int = 1
) -> DataFrame:
    """Keep rows whose ``key`` occurs ``at_least`` times or more, adding the count as ``count_col``."""
    counts = (
        df.groupBy(key)
        .agg(F.count("*").alias(count_col))
        .where(F.col(count_col) >= at_least)
    )
    return df.join(materialize(counts), key)


def join_in_blocks(probe: DataFrame, members: DataFrame, member_col: str) -> DataFrame:
    """Run a salted join on ``group``, hashing each group's ``members`` by ``member_col`` into bounded-size blocks.

    The join has a small input and a large output. Adaptive execution plans by input size, so it would coalesce
    the partitions and would not split a large group.
    """
    counts = members.groupBy("group").agg(
        F.ceil(F.count("*") / BLOCK_MEMBERS).alias("_blocks")
    )
    block_counts = materialize(counts)
    join_keys = ["group", "_block"]
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = members.join(block_counts, "group").withColumn(
        "_block", F.pmod(F.xxhash64(member_col), "_blocks")
    )
    replicated = probe.join(block_counts, "group").withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    )
    return (
        replicated.repartition(num_partitions, *join_keys)
        .join(salted.repartition(num_partitions, *join_keys), join_keys)
        .drop("_block", "_blocks")
    )


def _alias_pair_side(df: DataFrame, side: str) -> DataFrame:
    return df.selectExpr("group", f"item AS item_{side}", f"groups AS groups_{side}")


def _count_cooccurrences(
    probe: DataFrame,
    members: DataFrame,
    threshold: OverlapThreshold,
    wide: bool = False,
) -> DataFrame:
    """Count the groups each ``probe`` item shares with more frequent items that pass the Jaccard size filter."""
    groups_a = F.col("groups_a")
    groups_b = F.col("groups_b")
    is_less_frequent = (groups_a < groups_b) | (
        (groups_a == groups_b) & (F.col("item_a") < F.col("item_b"))
    )
    passes_size_filter = (
        groups_a * threshold.min_jaccard.denominator
        >= groups_b * threshold.min_jaccard.numerator
    )
    left = _alias_pair_side(probe, "a")
    right = _alias_pair_side(members, "b")
    pairs = join_in_blocks(left, right, "item_b") if wide else left.join(right, "group")
    return (
        pairs.where(is_less_frequent & passes_size_filter)
        .groupBy(PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )


def _flag_suffix_groups(wide: DataFrame, threshold: OverlapThreshold) -> DataFrame:
    """Flag each item's suffix: the largest groups it can skip when matching items at least as frequent."""
    ordered = OrderedRows.sort(
        wide.withColumn("negated", -F.col("size")), ["negated", "group"], ["item"]
    )
    is_suffix = F.col("place") < threshold.required(F.col("groups"), F.col("groups"))
    ranked = ordered.with_running_sum("place", F.lit(1)).rows
    return ranked.select(*wide.columns, is_suffix.alias("set_aside"))


def find_overlapping_pairs(
    members: DataFrame,
    threshold: OverlapThreshold,
    narrow_size: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return one row per qualifying pair: ``item_a``, ``groups_a``, ``item_b``, ``groups_b`` and the ``shared`` count.

    ``item_a`` is the item in fewer groups, or the lower one on a tie. ``members`` is read more than once.
    """
    frequent = filter_by_key_count(
        members,
        "item",
        "groups",
        at_least=max(threshold.min_shared, threshold.min_groups),
    )
    with_sizes = materialize(filter_by_key_count(frequent, "group", "size", at_least=2))
    small_groups = with_sizes.where(F.col("size") <= narrow_size)
    large_groups = with_sizes.where(F.col("size") > narrow_size)
    min_overlap = threshold.required(F.col("groups_a"), F.col("groups_b"))
    if large_groups.isEmpty():
        return _count_cooccurrences(with_sizes, with_sizes, threshold).where(
            F.col("shared") >= min_overlap
        )

    large_groups = materialize(_flag_suffix_groups(large_groups, threshold))
    suffix_groups = large_groups.where("set_aside").selectExpr(
        "item AS item_a", "group"
    )
    candidates = materialize(
        _count_cooccurrences(
            union_all([small_groups, large_groups.where("NOT set_aside")]),
            with_sizes,
            threshold,
            wide=True,
        )
        .join(materialize(suffix_groups.groupBy("item_a").count()), "item_a", "left")
        .where(F.col("shared") + F.zeroifnull("count") >= min_overlap)
    )
    suffix_matches = (
        candidates.join(suffix_groups, "item_a")
        .join(
            large_groups.selectExpr("item AS item_b", "group"),
            ["item_b", "group"],
            "left_semi",
        )
        .withColumn("shared", F.lit(1))
    )
    totals = (
        union_all([candidates, suffix_matches])
        .groupBy(PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
    return totals.where(F.col("shared") >= min_overlap)


def normalize_pair_order(pairs: DataFrame) -> DataFrame:
    """Swap the sides of each pair where needed so that ``item_a`` is less than ``item_b``."""
    is_ordered = F.col("item_a") < F.col("item_b")
    swapped_cols = PAIR_COLUMNS[2:] + PAIR_COLUMNS[:2]
    return pairs.withColumns(
        {
            column: F.when(is_ordered, F.col(column)).otherwise(F.col(swapped))
            for column, swapped in zip(PAIR_COLUMNS, swapped_cols)
        }
    )
