"""Intermediate tables written to the cluster's shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import NoSharedFolderError
from orderloom.sources.files import PARQUET_OPTIONS, TemporaryFolder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be left unset only in local mode."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark_context.master.startswith("local"):
        raise NoSharedFolderError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return spark_context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, get_checkpoint_folder(spark))


def _write_and_reopen(
    spark: SparkSession, rows: DataFrame, folder: TemporaryFolder, **options: str
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.options(**{**PARQUET_OPTIONS, **options}).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that is deleted on application exit.

    Besides truncating lineage, this helps joins against an aggregate. Spark can use the table's actual
    size to decide on a broadcast, and it can apply skew join optimization, which requires both sides
    to come directly from a shuffle.
    """
    spark = rows.sparkSession
    return _write_and_reopen(spark, rows, create_scratch_folder(spark))


class Workspace:
    """Context manager for intermediate tables, which are deleted on release or when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[object, TemporaryFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def folder(self) -> str:
        """Create an empty scratch folder and return its path."""
        folder = create_scratch_folder(self._spark)
        self._folders[folder.path] = folder
        return folder.path

    def write(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize ``rows`` in this workspace, passing ``options`` to the Parquet writer."""
        path = self.folder()
        table = _write_and_reopen(self._spark, rows, self._folders[path], **options)
        self._folders[table] = self._folders.pop(path)
        return table

    def release(self, *tables: DataFrame | str) -> None:
        """Delete the given tables or folders from this workspace. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a table bound to the ``spark`` session, deleting it when the ``with`` block exits."""
    with Workspace(spark) as workspace:
        yield workspace.write(rows)
