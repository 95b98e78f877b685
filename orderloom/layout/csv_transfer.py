"""Lossless CSV export and import of tables."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderloom.model.tables import TABLES
from orderloom.operators.frames import (
    compare_rows,
    cross_join_summaries,
    union_with_label,
)
from orderloom.operators.resets import drop_tables_before_copy
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import read_csv, write_csv
from orderloom.sources.tables import Source, Target, open_tables, open_target

LARGE_TABLES = ("shop_customer", "shop_order", "order_item", "product")


def _summarize_round_trip(loaded_df: DataFrame, original_df: DataFrame) -> DataFrame:
    null_counts = [F.count_if(F.col(column).isNull()) for column in loaded_df.columns]
    string_cols = [
        field.name
        for field in loaded_df.schema
        if isinstance(field.dataType, StringType)
    ]
    string_lengths = [F.zeroifnull(F.sum(F.length(column))) for column in string_cols]
    latest_created_at = (
        F.max("created_at") if "created_at" in loaded_df.columns else F.lit(None)
    )
    summary = loaded_df.agg(
        F.count("*").alias("row_count"),
        sum(null_counts).alias("null_values"),
        sum(string_lengths, F.lit(0)).cast("long").alias("text_length"),
        latest_created_at.cast("timestamp_ntz").alias("latest_created_at"),
    )
    return cross_join_summaries(
        summary, compare_rows(loaded_df, original_df).select("differing_rows")
    )


def export_and_import_csv(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    table_names: Sequence[str] = LARGE_TABLES,
    csv_folder: str | None = None,
) -> DataFrame:
    """Export tables to CSV, load the files into typed tables, and reconcile them with the originals.

    Each table is exported to a new folder under ``csv_folder``, which defaults to a location inside the target.
    """
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    csv_folder = csv_folder or f"{warehouse.root}/csv_exports/{uuid4().hex}"
    with warehouse.change() as txn:

        def round_trip_table(name: str) -> None:
            write_csv(tables[name].select(TABLES[name].columns), f"{csv_folder}/{name}")
            txn.replace(name, read_csv(spark, f"{csv_folder}/{name}", TABLES[name]))

        drop_tables_before_copy(txn, tables, [TABLES[name] for name in table_names])
        run_concurrently(spark, round_trip_table, table_names)
    return union_with_label(
        "table_name",
        {
            name: _summarize_round_trip(warehouse[name], tables[name])
            for name in table_names
        },
    )
