"""A directory of Parquet tables with atomic, manifest-based commits.

Spark writes each batch of rows to a new folder, ``<table>/write_id=<id>[/<partition>=<date>]``. A transaction
commits atomically across tables by adding a small file to ``_manifests`` that lists the active folders.
Nothing is overwritten or deleted, so a job that fails midway leaves the previous version readable and can
safely be rerun. A warehouse supports only one writing job at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from datetime import date
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.errors import ConcurrentModificationError
from orderloom.sources import files
from orderloom.sources.files import PARQUET_OPTIONS

MANIFEST_FOLDER = "_manifests"
WRITE_PREFIX = "write_id=w"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Tables are partitioned by a date column; rows where it is null form the default partition.
Partition = date | None


def _parse_partition_value(folder: str) -> Partition:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", NULL_PARTITION) else date.fromisoformat(value)


class WarehouseState(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames, as defined by one manifest."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self.manifest = manifest
        self._opened: dict[str, tuple[dict[str, Any], DataFrame]] = {}

    @property
    def notes(self) -> dict[str, Any]:
        """Job progress metadata, committed atomically with the data."""
        return self.manifest["notes"]

    @property
    def _entries(self) -> dict[str, dict[str, Any]]:
        return self.manifest["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries)

    def __len__(self) -> int:
        return len(self._entries)

    def __contains__(self, table: object) -> bool:
        return table in self._entries

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table. Folders are immutable, so the file listing is cached until its manifest entry changes."""
        entry, df = self._opened.get(table, (None, None))
        if entry != self._entries[table]:
            entry = deepcopy(self._entries[table])
            df = self._read(table, entry["folders"])
            self._opened[table] = entry, df
        # Re-alias the columns to avoid ambiguous references in self-joins.
        return df.toDF(*df.columns)

    def read_partitions(
        self, table: str, partitions: Collection[Partition]
    ) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._read(table, self._folders_of(table, partitions))

    def read_folders(self, table: str, folders: Iterable[str]) -> DataFrame:
        """Read the given folders of a table, whether or not the manifest references them."""
        return self._read(table, list(folders))

    def write_ahead(
        self, table: str, df: DataFrame, batch_column: str
    ) -> dict[int, list[str]]:
        """Stage data for multiple transactions in one job and return the folders for each ``batch_column`` value.

        The table is unchanged until a transaction adds the folders with ``attach``.
        """
        write_folder = WRITE_PREFIX + uuid4().hex
        partition_by = self.partition_column(table)
        path = self.path(table, write_folder)
        schema = self._schema(table).add(batch_column, "integer")
        partition_columns = (
            [batch_column, partition_by] if partition_by else [batch_column]
        )
        df.to(schema).write.options(**PARQUET_OPTIONS).parquet(
            path, partitionBy=partition_columns
        )
        folders = {}
        for name in files.list_folder(self.spark, path):
            batch_id = int(name.partition("=")[2])
            # Spark can only read folders as one table if they are at the same directory depth.
            if not files.rename_if_absent(
                self.spark, f"{path}/{name}", f"{path}-{batch_id}"
            ):
                raise OSError(f"Could not rename {path}/{name}")
            folders[batch_id] = self._written_folders(
                table, f"{write_folder}-{batch_id}"
            )
        return folders

    def _written_folders(self, table: str, write_folder: str) -> list[str]:
        if not self.partition_column(table):
            return [write_folder]
        return [
            f"{write_folder}/{name}"
            for name in files.list_folder(self.spark, self.path(table, write_folder))
        ]

    def _folders_of(self, table: str, partitions: Collection[Partition]) -> list[str]:
        requested = set(partitions)
        return [
            folder
            for folder in self._entries[table]["folders"]
            if _parse_partition_value(folder) in requested
        ]

    def partition_column(self, table: str) -> str | None:
        return self._entries[table]["partition_by"]

    def partition_folders(self, table: str) -> dict[Partition, list[str]]:
        """Return the folders of each partition. An unpartitioned table has only the default partition."""
        partitions: dict[Partition, list[str]] = {}
        for folder in self._entries[table]["folders"]:
            partitions.setdefault(_parse_partition_value(folder), []).append(folder)
        return partitions

    def path(self, table: str, folder: str = "") -> str:
        return f"{self.root}/{table}/{folder}"

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entries[table]["schema"])

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        schema = self._schema(table)
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", self.path(table))
        return reader.parquet(*[self.path(table, folder) for folder in folders]).to(
            schema
        )


class Draft(WarehouseState):
    """A set of pending changes. It reads its own writes, which other readers cannot see until commit.

    Multiple threads may write to the same transaction.
    """

    def __init__(self, base_state: WarehouseState):
        super().__init__(
            base_state.spark, base_state.root, deepcopy(base_state.manifest)
        )
        self._opened = base_state._opened
        self._lock = Lock()

    def create(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        entry = {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": partition_by,
            "folders": [],
        }
        self._entries.setdefault(table, entry)

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``df`` and return the written rows. ``partition_by`` only applies to a new table."""
        self.create(table, df.schema, partition_by)
        return self._read(table, self._exchange(table, [], df))

    def attach(self, table: str, folders: list[str]) -> None:
        """Add folders staged by ``write_ahead`` to the table."""
        with self._lock:
            self._entries[table]["folders"] += folders

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self.drop(table)
        return self.append(table, df, partition_by)

    def replace_partitions(
        self, table: str, partitions: Collection[Partition], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the files of other partitions untouched."""
        self._exchange(table, self._folders_of(table, partitions), df)

    def rewrite_folders(
        self,
        table: str,
        folders: list[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the given folders with the result of applying ``transform`` to their rows."""
        self._exchange(table, folders, transform(self._read(table, folders)))

    def annotate(self, table: str, column: str, metadata: dict[str, Any]) -> None:
        """Set a column's metadata in the table schema."""
        schema = self._schema(table)
        schema[column].metadata = metadata
        self._entries[table]["schema"] = schema.jsonValue()

    def drop(self, table: str) -> None:
        self._entries.pop(table, None)

    def _exchange(self, table: str, old_folders: list[str], df: DataFrame) -> list[str]:
        """Write ``df`` to new folders that replace ``old_folders`` in the manifest, and return the new folders."""
        write_folder = WRITE_PREFIX + uuid4().hex
        partition_by = self.partition_column(table)
        path = self.path(table, write_folder)
        df.to(self._schema(table)).write.options(**PARQUET_OPTIONS).parquet(
            path, partitionBy=partition_by
        )
        new_folders = self._written_folders(table, write_folder)
        with self._lock:
            entry = self._entries[table]
            entry["folders"] = [
                folder for folder in entry["folders"] if folder not in old_folders
            ] + new_folders
        return new_folders


class Warehouse(WarehouseState):
    """The latest committed tables under ``root``. A missing directory is treated as an empty warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root.rstrip("/"), {"version": 0, "tables": {}, "notes": {}}
        )
        self.refresh()

    def refresh(self) -> None:
        """Load the latest committed manifest.

        Versions are consecutive, so an exponential search finds the latest with few existence checks.
        """
        version, step = self.manifest["version"], 1
        while step:
            if files.exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self.manifest["version"]:
            self.manifest = json.loads(
                files.read_text(self.spark, self._manifest_path(version))
            )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{MANIFEST_FOLDER}/{version:012d}.json"

    def unused_folders(self) -> list[str]:
        """Return the data folders that the current manifest does not reference."""
        unused = []
        for table in files.list_folder(self.spark, self.root):
            active = set(self._entries[table]["folders"]) if table in self else set()
            for write_folder in files.list_folder(self.spark, self.path(table)):
                if write_folder.startswith(WRITE_PREFIX) and write_folder not in active:
                    subfolders = {
                        f"{write_folder}/{name}"
                        for name in files.list_folder(
                            self.spark, self.path(table, write_folder)
                        )
                    }
                    unreferenced = (
                        subfolders - active if subfolders & active else [write_folder]
                    )
                    unused += [self.path(table, folder) for folder in unreferenced]
        return sorted(unused)

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Open a transaction that commits when the ``with`` block exits. Nothing is committed if it raises."""
        txn = Draft(self)
        yield txn
        if txn.manifest != self.manifest:
            self._publish({**txn.manifest, "version": txn.manifest["version"] + 1})

    def _publish(self, manifest: dict[str, Any]) -> None:
        temp_path = f"{self.root}/{MANIFEST_FOLDER}/_{uuid4().hex}"
        files.create_text_file(self.spark, temp_path, json.dumps(manifest))
        if not files.rename_if_absent(
            self.spark, temp_path, self._manifest_path(manifest["version"])
        ):
            raise ConcurrentModificationError(
                f"{self.root} was changed by another job; run this one again"
            )
        self.manifest = manifest
