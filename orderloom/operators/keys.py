"""Generate surrogate keys for new rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import collect_scalar, union_all
from orderloom.operators.ordered import add_row_numbers
from orderloom.sources.warehouse import Draft


def get_next_id(key: str, *dfs: DataFrame) -> int:
    """Return the maximum ``key`` across the DataFrames plus one, or 1 if they contain no ids."""
    max_id = collect_scalar(union_all(df.select(key) for df in dfs), F.max(key))
    return 1 if max_id is None else max_id + 1


def in_id_range(key: str, df: DataFrame) -> Column:
    """Return a predicate that checks whether ``key`` is between its minimum and maximum in ``df``.

    Rows outside this range cannot join with ``df``. Unlike the join, the predicate lets Spark skip row groups.
    """
    return F.col(key).between(*df.agg(F.min(key), F.max(key)).first())


def next_id_property(key: str) -> str:
    """Return the name of the warehouse metadata entry that exposes the next available ``key`` to other systems."""
    return f"next {key}"


def advance_id_sequence(txn: Draft, key: str, df: DataFrame) -> None:
    """Advance the next available id in the warehouse metadata past the ids in ``df``. The sequence never decreases."""
    metadata_key = next_id_property(key)
    txn.notes[metadata_key] = max(txn.notes.get(metadata_key, 1), get_next_id(key, df))


def fill_missing_ids(
    df: DataFrame, key: str, order_by: Sequence[str], first_id: int
) -> DataFrame:
    """Fill null ids sequentially from ``first_id``, keeping existing ids. ``assigned`` flags the generated ones."""
    rows_with_ids = df.where(F.col(key).isNotNull())
    numbered = add_row_numbers(
        df.where(F.col(key).isNull()), order_by, key, first_id
    ).rows
    return rows_with_ids.withColumn("assigned", F.lit(False)).unionByName(
        numbered.withColumn("assigned", F.lit(True))
    )
