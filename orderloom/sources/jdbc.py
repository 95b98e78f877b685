"""JDBC access to the order system's database. The JDBC driver jar must be on Spark's classpath."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model.tables import STORED_TABLES, TABLES
from orderloom.sources.tables import Tables

# Maps each table name to its SQL identifier in the order database, quoted where needed.
JDBC_TABLE_NAMES = {table.name: table.name for table in STORED_TABLES} | {
    "shop_customer": "customer",
    "shop_order": '"order"',
}
JDBC_BATCH_SIZE = "10000"


class JdbcDatabase(Tables):
    """A JDBC source for any job. Reads and writes use at most ``connections`` concurrent connections.

    ``properties`` holds the JDBC connection properties, including the user and password.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        table_names: Mapping[str, str] = JDBC_TABLE_NAMES,
        connections: int = 16,
    ):
        self._spark = spark
        self._url = url
        self._names = table_names
        self._connections = connections
        self._properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": JDBC_BATCH_SIZE,
            "batchsize": JDBC_BATCH_SIZE,
            **(properties or {}),
        }

    def __contains__(self, table: object) -> bool:
        return table in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def __getitem__(self, table: str) -> DataFrame:
        """Read the table in parallel by id range and cast it to its declared types. Filters are pushed down."""
        jdbc_name = self._names[table]
        table_def = TABLES[table]
        id_column = table_def.id_column
        bounds_query = f"(SELECT min({id_column}) AS low, max({id_column}) AS high FROM {jdbc_name}) bounds"
        min_id, max_id = self._spark.read.jdbc(
            self._url, bounds_query, properties=self._properties
        ).first()
        df = self._spark.read.jdbc(
            self._url,
            jdbc_name,
            id_column,
            min_id or 0,
            max_id or 0,
            self._connections,
            properties=self._properties,
        )
        available_fields = [
            field for field in table_def.fields if field.name in df.columns
        ]
        return df.select(
            [F.col(field.name).cast(field.type) for field in available_fields]
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows in batches. Each connection commits independently, and the database enforces its constraints."""
        writer = df.select(TABLES[table].columns).write.option(
            "numPartitions", self._connections
        )
        writer.jdbc(
            self._url, self._names[table], mode="append", properties=self._properties
        )
