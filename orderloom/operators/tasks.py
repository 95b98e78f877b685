"""Size shuffles by row count, for steps that hold all of a task's rows in memory.

Adaptive execution coalesces partitions by compressed size, which makes millions of narrow rows look small. It
respects an explicit partition count, so with one a larger input produces more tasks rather than larger ones.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_ROWS_PER_TASK = 500_000
SAMPLES_PER_TASK = 100


def compute_task_count(df: DataFrame) -> int:
    """Count the rows and return a task count that bounds the rows per task and uses every core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(df.count() / HELD_ROWS_PER_TASK),
    )


def has_skewed_key(df: DataFrame, key: str) -> bool:
    """Estimate from a sample whether any ``key`` value exceeds the per-task row limit. Only used to choose a plan."""
    fraction = min(1.0, SAMPLES_PER_TASK / HELD_ROWS_PER_TASK)
    sample_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    return not sample_counts.where(
        F.col("count") > fraction * HELD_ROWS_PER_TASK
    ).isEmpty()
