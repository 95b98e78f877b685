"""Bucket orders and order lines on their join key, so that they can be joined without a shuffle."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from orderloom.layout.monthly import partition_summary
from orderloom.model.declarations import Table
from orderloom.model.tables import FACTS, LINE
from orderloom.operators.partitions import ORDER_MONTH, SEASON_MONTHS, with_order_month
from orderloom.operators.sales_lines import ORDER_KEY
from orderloom.session import run_concurrently
from orderloom.sources.metastore import CatalogDatabase
from orderloom.sources.tables import Source, open_tables

LINES_PER_BUCKET = 20_000_000


def bucket_facts_by_order(
    spark: SparkSession, source: Source, *, database: str, buckets: int | None = None
) -> DataFrame:
    """Create and analyze both fact tables in a catalog database, partitioned by month and bucketed by order.

    Joining lines to orders is the one large shuffle in every report, and bucketing eliminates it.
    The trade-off is that a single task reads all of an order's lines, so the layout suits data without huge orders.
    The tables must not exist yet. Returns the row count and amount of each partition.
    """
    tables = open_tables(spark, source)
    buckets = buckets or max(
        spark.sparkContext.defaultParallelism,
        ceil(tables[LINE.name].count() / LINES_PER_BUCKET),
    )

    def create_bucketed_table(fact: Table) -> None:
        table_name = f"{database}.{fact.name}"
        # Repartition to one bucket per task, so that one file is written per bucket and month.
        df = with_order_month(tables[fact.name], SEASON_MONTHS).repartition(
            buckets, *ORDER_KEY
        )
        writer = df.write.format("parquet").partitionBy(ORDER_MONTH)
        writer.bucketBy(buckets, *ORDER_KEY).sortBy(*ORDER_KEY).saveAsTable(table_name)
        spark.sql(
            "ANALYZE TABLE IDENTIFIER(:name) COMPUTE STATISTICS FOR ALL COLUMNS",
            {"name": table_name},
        )

    run_concurrently(spark, create_bucketed_table, FACTS)
    return partition_summary(CatalogDatabase(spark, database)).drop("next_id")
