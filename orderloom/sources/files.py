"""File utilities for any Hadoop-compatible file system that Spark is configured to access."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Row groups are Spark's unit of data skipping and task splitting. These rows are so narrow that a file
# would otherwise be a single row group with many millions of rows.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": "250000"}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or ``[]`` if it is missing."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if needed and return its qualified path. Raise if it exists and is not empty."""
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 text file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def rename_if_absent(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename a file unless ``new_path`` already exists, and return whether it was renamed."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    _, new_hadoop_path = _get_filesystem_and_path(spark, new_path)
    return not file_system.exists(new_hadoop_path) and file_system.rename(
        hadoop_path, new_hadoop_path
    )


class TemporaryFolder:
    """A temporary folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/orderloom-{uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
