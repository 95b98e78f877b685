"""Reset a warehouse and report its feed status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model.companions import FEED_LOGS
from orderloom.model.tables import DIMENSIONS, FACTS
from orderloom.operators.frames import cross_join_summaries, union_all, union_with_label
from orderloom.operators.resets import drop_dimensions, drop_tables, truncate_facts
from orderloom.sources.tables import Source, Tables, Target, open_tables, open_target


def _count_rows(
    spark: SparkSession, tables: Tables, table_names: list[str], alias: str
) -> DataFrame:
    existing_tables = [tables[name].select() for name in table_names if name in tables]
    return union_all([spark.range(0), *existing_tables]).agg(F.count("*").alias(alias))


def feed_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows and the rejected messages (quarantined or awaiting a parent row) for each feed target table."""
    tables = open_tables(spark, source)
    counts = {
        name: cross_join_summaries(
            _count_rows(spark, tables, [name], "row_count"),
            _count_rows(
                spark, tables, [logs.quarantine, logs.waiting], "refused_messages"
            ),
        )
        for name, logs in FEED_LOGS.items()
    }
    return union_with_label("table_name", counts)


def reset_facts(spark: SparkSession, target: Target) -> DataFrame:
    """Truncate orders and lines, clear their feed logs and derived data, and reset their id sequences.

    Dimensions and snapshot history are preserved. Returns the resulting ``feed_status``.
    """
    warehouse = open_target(spark, target)
    with warehouse.change() as txn:
        truncate_facts(txn)
    return feed_status(spark, warehouse)


def reset_warehouse(spark: SparkSession, target: Target) -> DataFrame:
    """Drop the fact tables, truncate the dimensions, and clear their feed logs and derived data.

    Only snapshot history is preserved. Returns the resulting ``feed_status``.
    """
    warehouse = open_target(spark, target)
    with warehouse.change() as txn:
        drop_tables(txn, FACTS)
        drop_dimensions(txn)
        for table in DIMENSIONS:
            txn.create(table.name, table.schema)
    return feed_status(spark, warehouse)
