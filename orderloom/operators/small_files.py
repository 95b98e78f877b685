"""Compaction of the small files that repeated appends leave in a table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.session import run_concurrently
from orderloom.sources.warehouse import WRITE_PREFIX, Draft, Partition, WarehouseState

TARGET_FILE_BYTES = 128 * 1024**2


@dataclass(frozen=True)
class Footprint:
    files: int = 0
    bytes: int = 0

    @classmethod
    def total(cls, footprints: Iterable["Footprint"]) -> "Footprint":
        footprints = list(footprints)
        return cls(
            sum(footprint.files for footprint in footprints),
            sum(footprint.bytes for footprint in footprints),
        )

    def files_needed(self, file_bytes: float) -> int:
        return max(1, ceil(self.bytes / file_bytes))


def get_folder_stats(
    state: WarehouseState, table: str
) -> dict[Partition, dict[str, Footprint]]:
    """Return the file count and total size of each folder by partition. Spark lists the files without opening them."""
    partitions = state.partition_folders(table)
    paths = [
        state.path(table, folder)
        for folders in partitions.values()
        for folder in folders
    ]
    folder_expr = F.regexp_extract("path", f".*/({WRITE_PREFIX}.*)/", 1)
    listing = (
        state.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
    )
    totals = listing.groupBy(folder_expr).agg(F.count("*"), F.sum("length")).collect()
    folder_stats = {
        folder: Footprint(file_count, total_bytes)
        for folder, file_count, total_bytes in totals
    }
    return {
        partition: {folder: folder_stats.get(folder, Footprint()) for folder in folders}
        for partition, folders in partitions.items()
    }


def compact_small_files(
    txn: Draft,
    table: str,
    sort_by: Sequence[str] = (),
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact each partition's small files into files of about ``file_bytes``, without a shuffle.

    Folders whose files already average more than half that size are skipped. The cost therefore scales with the
    appended data rather than the table size, and the operation is idempotent.
    """
    sort_cols = [column for column in (txn.partition_column(table), *sort_by) if column]

    def compact_partition(folder_stats: dict[str, Footprint]) -> None:
        folders_to_compact = [
            folder
            for folder, stats in folder_stats.items()
            if stats.bytes <= stats.files * file_bytes / 2
        ]
        total_stats = Footprint.total(
            folder_stats[folder] for folder in folders_to_compact
        )

        def coalesce_and_sort(df: DataFrame) -> DataFrame:
            coalesced = df.coalesce(total_stats.files_needed(file_bytes))
            return (
                coalesced.sortWithinPartitions(*sort_cols) if sort_cols else coalesced
            )

        if total_stats.files > total_stats.files_needed(file_bytes / 2):
            txn.rewrite_folders(table, folders_to_compact, coalesce_and_sort)

    run_concurrently(
        txn.spark, compact_partition, get_folder_stats(txn, table).values()
    )
