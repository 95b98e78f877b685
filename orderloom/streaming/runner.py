"""Run streaming queries that write to a warehouse with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.model.declarations import Table
from orderloom.operators.small_files import compact_small_files
from orderloom.session import RUNTIME_DEFAULTS, temporary_defaults
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Folder, ParquetExport
from orderloom.sources.warehouse import Draft, Warehouse

# Without a watermark, state is never evicted, so store it on disk rather than on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and compaction settings for a streaming query.

    By default the query processes all available files and stops, and the next run resumes from the checkpoint.
    With ``every`` set to an interval such as ``"1 minute"``, it polls for new files until stopped. Small
    output files are compacted periodically while the query runs.
    """

    files_per_batch: int = 1000
    every: str | None = None
    batches_per_compaction: int = 30


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, source: Folder, table: Table, pace: Pace
) -> DataFrame:
    return ParquetExport(spark, source).stream(table, pace.files_per_batch)


def _compact_changed_tables(txn: Draft, warehouse: Warehouse) -> None:
    for table in warehouse:
        if txn.partition_folders(table) != warehouse.partition_folders(table):
            compact_small_files(txn, table)


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch of ``stream`` and commit its writes.

    The batch ID is committed with the data to make writes idempotent. If the job fails before Spark
    checkpoints a committed batch, Spark replays it and the stored ID prevents it from being applied twice.
    """
    spark = warehouse.spark
    last_batch_key = f"last batch of {name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # Staging evaluates the batch exactly once, which the state store requires even for a replayed batch.
        with staged(spark, batch) as staged_batch, warehouse.change() as txn:
            if batch_id != txn.notes.get(last_batch_key):
                process_batch(txn, staged_batch)
                txn.notes[last_batch_key] = batch_id
                if (batch_id + 1) % pace.batches_per_compaction == 0:
                    _compact_changed_tables(txn, warehouse)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with temporary_defaults(spark, STATE_DEFAULTS | RUNTIME_DEFAULTS):
        query = writer.option(
            "checkpointLocation", f"{warehouse.root}/_streams/{name}"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
