"""Read tables from a database in the Spark catalog."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.tables import Tables


class CatalogDatabase(Tables):
    """A catalog source for any job. Unlike a folder, it also gives Spark bucketing metadata and statistics."""

    def __init__(self, spark: SparkSession, database: str):
        self._spark = spark
        self._database = database

    def __contains__(self, table: object) -> bool:
        return self._spark.catalog.tableExists(f"{self._database}.{table}")

    def __iter__(self) -> Iterator[str]:
        return (
            table.name
            for table in self._spark.catalog.listTables(self._database)
            if not table.isTemporary
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self:
            raise KeyError(table)
        return self._spark.table(f"{self._database}.{table}")
