"""Warehouse file maintenance: compact small files and list unused data folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import sum_money
from orderloom.layout.monthly import SORT_COLUMNS
from orderloom.model.tables import CONTROL_TOTAL_COLUMNS
from orderloom.operators.frames import create_literal_df
from orderloom.operators.partitions import ORDER_MONTH, partition_name
from orderloom.operators.small_files import (
    TARGET_FILE_BYTES,
    Footprint,
    get_folder_stats,
    compact_small_files,
)
from orderloom.sources.tables import Folder, open_target
from orderloom.sources.warehouse import Partition, Warehouse


def _measure_partitions(warehouse: Warehouse, table: str) -> dict[Partition, Footprint]:
    folder_stats = get_folder_stats(warehouse, table)
    return {
        partition: Footprint.total(folders.values())
        for partition, folders in folder_stats.items()
    }


def compact_order_partitions(
    spark: SparkSession,
    target: Folder | Warehouse,
    *,
    table: str = "order_item",
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the small files left by appends in a fact table's partitions, without changing the data.

    Returns each partition's row count and amount, with its file counts before and after compaction.
    """
    warehouse = open_target(spark, target)
    stats_before = _measure_partitions(warehouse, table)
    with warehouse.change() as txn:
        compact_small_files(txn, table, SORT_COLUMNS[table], file_bytes)
    stats_after = _measure_partitions(warehouse, table)

    file_stats_df = create_literal_df(
        spark,
        [
            (partition, stats_before[partition].files, stats.files, stats.bytes)
            for partition, stats in stats_after.items()
        ],
        "month date, files_before long, files_after long, bytes_after long",
    )
    return (
        warehouse[table]
        .groupBy(ORDER_MONTH)
        .agg(
            F.count("*").alias("row_count"),
            sum_money(CONTROL_TOTAL_COLUMNS[table]).alias("amount"),
        )
        .join(file_stats_df, F.col(ORDER_MONTH).eqNullSafe(F.col("month")))
        .select(partition_name(table).alias("partition_name"), "*")
        .drop(ORDER_MONTH, "month")
    )


def superseded_folders(spark: SparkSession, target: Folder | Warehouse) -> DataFrame:
    """List the data folders left unused by compactions, merges and aborted jobs.

    The library never deletes from a warehouse. These folders are safe to remove while no job is using it.
    """
    folders = open_target(spark, target).unused_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")
