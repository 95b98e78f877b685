"""Skew-resistant row numbers, running sums and lag/lead values over groups of any size.

A window sends a whole group to one task. Here the rows are range-partitioned evenly by the group and order
columns, so a large group spans multiple partitions. Windows then run within each partition, and values are
carried across partition boundaries by broadcasting at most two rows per partition.

The group and order columns together must uniquely identify a row and contain no nulls. Ordering is ascending.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.sources.scratch import materialize

RANGE_PARTITION_ID = "_slice"
CARRY_OVER = "_handed_over"

# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
POSITION_BITS = 33


def _range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    partitioned = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return partitioned.withColumn(RANGE_PARTITION_ID, F.spark_partition_id())


@dataclass(frozen=True)
class NumberedRows:
    rows: DataFrame
    count: int


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> NumberedRows:
    """Add consecutive row numbers in ``output_col``, beginning at ``start``."""
    position = F.monotonically_increasing_id() % 2**POSITION_BITS
    partitioned = materialize(
        _range_partition(df, order_by).withColumn(output_col, position)
    )
    row_counts = dict(partitioned.groupBy(RANGE_PARTITION_ID).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col(RANGE_PARTITION_ID)
    ]
    return NumberedRows(
        partitioned.withColumn(output_col, F.col(output_col) + offset).drop(
            RANGE_PARTITION_ID
        ),
        sum(row_counts.values()),
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows sorted within their groups. Create with ``sort`` and read the result from ``rows``."""

    sliced: DataFrame
    group_by: Sequence[str]
    order_by: Sequence[str]
    edge_groups: DataFrame

    @classmethod
    def sort(
        cls, df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
    ) -> "OrderedRows":
        # Range boundaries are sampled, so materialize the partitions to keep them stable across reads.
        partitioned = materialize(_range_partition(df, [*group_by, *order_by]))
        # Only the first and last group of a partition can extend into another partition.
        segment_key = F.struct(*group_by, RANGE_PARTITION_ID)
        boundaries = partitioned.groupBy(RANGE_PARTITION_ID).agg(
            F.array(F.min(segment_key), F.max(segment_key)).alias("edges")
        )
        return cls(
            partitioned, group_by, order_by, boundaries.select(F.inline("edges"))
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(RANGE_PARTITION_ID)

    def where(self, condition: Column) -> "OrderedRows":
        """Filter the rows for subsequent steps without re-sorting."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def with_running_sum(self, output_col: str, value: Column) -> "OrderedRows":
        """Add the cumulative sum of ``value`` within each group, including the current row."""
        preceding_partitions = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._extend(
            output_col,
            value,
            summary=F.sum(output_col),
            handover=F.sum(output_col).over(preceding_partitions),
            result=F.zeroifnull(F.sum(output_col).over(running_window))
            + F.zeroifnull(CARRY_OVER),
        )

    def with_previous(self, output_col: str, value: Column) -> "OrderedRows":
        """Add the nearest non-null ``value`` before each row in its group."""
        return self._with_neighbour(output_col, value, "lag", F.max_by)

    def with_following(self, output_col: str, value: Column) -> "OrderedRows":
        """Add the nearest non-null ``value`` after each row in its group."""
        return self._with_neighbour(output_col, value, "lead", F.min_by)

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.group_by, RANGE_PARTITION_ID).orderBy(
            *self.order_by
        )

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group_by).orderBy(RANGE_PARTITION_ID)

    def _with_neighbour(
        self,
        output_col: str,
        value: Column,
        offset_func: str,
        boundary_agg: Callable[..., Column],
    ) -> "OrderedRows":
        offset_expr = F.expr(f"{offset_func}({output_col}) IGNORE NULLS")
        return self._extend(
            output_col,
            value,
            summary=boundary_agg(
                output_col,
                F.when(F.col(output_col).isNotNull(), F.struct(*self.order_by)),
            ),
            handover=offset_expr.over(self._across_slices),
            result=F.coalesce(offset_expr.over(self._within_slice), CARRY_OVER),
        )

    def _extend(
        self,
        output_col: str,
        value: Column,
        summary: Column,
        handover: Column,
        result: Column,
    ) -> "OrderedRows":
        """Add ``output_col``, initialized to ``value`` and then overwritten with ``result``.

        In between, ``summary`` aggregates it per group and partition, and ``handover`` combines the aggregates of
        the other partitions into the ``CARRY_OVER`` column, which ``result`` can reference.
        """
        segment_keys = [*self.group_by, RANGE_PARTITION_ID]
        df = self.sliced.withColumn(output_col, value)
        boundary_rows = (
            df.join(F.broadcast(self.edge_groups), segment_keys, "left_semi")
            if self.group_by
            else df
        )
        carry_over = (
            boundary_rows.groupBy(segment_keys)
            .agg(summary.alias(output_col))
            .select(*segment_keys, handover.alias(CARRY_OVER))
        )
        result_df = df.join(F.broadcast(carry_over), segment_keys, "left").withColumn(
            output_col, result
        )
        return replace(self, sliced=result_df.drop(CARRY_OVER))
