"""Estimate the heavy hitters in each group without shuffling the long tail."""

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCHES_PER_MERGE = 50


def estimate_heavy_hitters(df: DataFrame, counters: int) -> DataFrame:
    """Estimate the total ``weight`` per ``group`` and ``item``. All three columns must be integers.

    Each task builds a Misra-Gries summary of at most ``counters`` items per group, and the summaries are summed
    (Agarwal et al., "Mergeable Summaries", 2012). With positive weights, the result never overestimates, and
    underestimates by at most ``1 / (counters + 1)`` of the group's weight; a missing item has an estimate of 0.
    Each group also has a row with a null ``item`` that holds its exact total weight.
    """

    # Task code is defined in nested functions so that executors do not need this library installed.
    def merge_summaries(pdfs: list[pd.DataFrame]) -> pd.DataFrame:
        """Sum weights per item, subtract each group's ``counters + 1``-th largest, and keep the positive weights."""
        summary = (
            pd.concat(pdfs)
            .groupby(["group", "item"], as_index=False, sort=False)["weight"]
            .sum()
        )
        decrement = summary.groupby("group")["weight"].transform(
            lambda weights: (
                weights.nlargest(counters + 1).iloc[-1]
                if len(weights) > counters
                else 0
            )
        )
        summary["weight"] -= decrement
        return summary[summary["weight"] > 0]

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, group_totals = [], Counter()
        for batch in batches:
            group_totals.update(batch.groupby("group")["weight"].sum().to_dict())
            buffer = (
                [merge_summaries(buffer), batch]
                if len(buffer) >= BATCHES_PER_MERGE
                else [*buffer, batch]
            )
        if group_totals:
            yield merge_summaries(buffer)
            yield pd.DataFrame(
                {
                    "group": list(group_totals),
                    "item": None,
                    "weight": list(group_totals.values()),
                }
            )

    columns = [F.col(name).cast("long") for name in ("group", "item", "weight")]
    partition_summaries = df.select(columns).mapInPandas(
        summarize_partition, "group long, item long, weight long"
    )
    return partition_summaries.groupBy("group", "item").agg(
        F.sum("weight").alias("weight")
    )
