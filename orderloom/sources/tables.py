"""Helpers for opening a job's source tables and target warehouse."""

import os
from collections import ChainMap
from collections.abc import Iterator, Mapping
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from orderloom.model.declarations import Table
from orderloom.model.tables import TABLES
from orderloom.sources import files
from orderloom.sources.scratch import create_scratch_folder
from orderloom.sources.warehouse import MANIFEST_FOLDER, Warehouse, WarehouseState

Folder = str | os.PathLike
Tables = Mapping[str, DataFrame]
Source = Folder | Tables
Target = Folder | Warehouse | None


class ParquetExport(Tables):
    """A folder with one Parquet file, or folder of files, per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self._spark = spark
        self._folder = os.fspath(folder).rstrip("/")

    def _path(self, table: object) -> str:
        return f"{self._folder}/{table}.parquet"

    def __contains__(self, table: object) -> bool:
        return table in TABLES and files.exists(self._spark, self._path(table))

    def __iter__(self) -> Iterator[str]:
        return (table for table in TABLES if table in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __getitem__(self, table: str) -> DataFrame:
        """Read the table with its declared schema, without schema inference."""
        return self._spark.read.schema(TABLES[table].schema).parquet(self._path(table))

    def stored_columns(self, table: str) -> list[str]:
        """Return the columns present in the files; reading with a declared schema fills missing ones with nulls."""
        return self._spark.read.parquet(self._path(table)).columns

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        """Read the table's files as a streaming DataFrame with its declared schema."""
        reader = self._spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The braces make the path a glob pattern, which, unlike a plain path, may also match a single file.
        return reader.parquet(f"{self._folder}/{{{table.name}.parquet}}")


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the tables of a Parquet export, a warehouse folder, or any mapping of names to DataFrames."""
    if isinstance(source, Mapping):
        return source
    folder = os.fspath(source)
    if files.exists(spark, f"{folder}/{MANIFEST_FOLDER}"):
        return Warehouse(spark, folder)
    return ParquetExport(spark, folder)


def open_target(spark: SparkSession, target: Target) -> Warehouse:
    """Open the target warehouse. With no target (a dry run), use a temporary one deleted on application exit."""
    if isinstance(target, Warehouse):
        return target
    return Warehouse(
        spark,
        create_scratch_folder(spark).path if target is None else os.fspath(target),
    )


def open_for_merge(
    spark: SparkSession, source: Source, target: Target
) -> tuple[Tables, Warehouse]:
    """Return the tables to validate new rows against (the target's, falling back to the source's) and the target."""
    warehouse = open_target(spark, target)
    return ChainMap(warehouse, open_tables(spark, source)), warehouse


def is_read_from(warehouse: WarehouseState, tables: Tables, table: str) -> bool:
    """Return whether a source table is, or is derived from, the warehouse table of the same name."""
    folder = files.qualify_path(warehouse.spark, warehouse.path(table))
    if isinstance(tables, WarehouseState):
        return files.qualify_path(tables.spark, tables.path(table)) == folder
    path_prefix = f"{urlparse(folder).path}/"
    return any(
        unquote(urlparse(file).path).startswith(path_prefix)
        for file in tables[table].inputFiles()
    )


def stored_columns(tables: Tables, table: str) -> list[str]:
    return (
        tables.stored_columns(table)
        if isinstance(tables, ParquetExport)
        else tables[table].columns
    )
