"""Positional row lookups for tables whose ids may be sparse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frames import union_with_label
from orderloom.operators.ordered import NumberedRows, add_row_numbers
from orderloom.quality.readiness import get_priced_products
from orderloom.sources.tables import Source, open_tables

POSITION = "_position"

# Sorted ids and positions compress so well that, without this cap, Spark would broadcast much larger
# lookup tables through the driver.
MAX_BROADCAST_CHOICES = 100_000


def index_by_position(rows: DataFrame, id_column: str, *columns: str) -> NumberedRows:
    """Select the id and any extra ``columns``, and add a zero-based position in ascending id order."""
    return add_row_numbers(
        rows.select(id_column, *columns), [id_column], POSITION, start=0
    )


def pick(rows: DataFrame, choices: NumberedRows, position: Column) -> DataFrame:
    """Join each row to the row of ``choices`` at ``position``."""
    lookup = (
        choices.rows
        if choices.count <= MAX_BROADCAST_CHOICES
        else choices.rows.hint("merge")
    )
    return rows.withColumn(POSITION, position).join(lookup, POSITION).drop(POSITION)


def dense_key_map(spark: SparkSession, source: Source) -> DataFrame:
    """Assign customers and priced products contiguous row numbers from 1 for positional lookups.

    ``rn`` is ordered by id. Products also get ``shuffled_rn``, a pseudorandom ordering by the hash of the id.
    """
    tables = open_tables(spark, source)
    customers = tables["shop_customer"].select(F.col("customer_id").alias("source_id"))
    products = get_priced_products(tables).select(
        F.col("product_id").alias("source_id"), "price"
    )
    hashed_products = products.withColumn("scramble", F.xxhash64("source_id"))
    key_maps = {
        "customer": customers,
        "product": add_row_numbers(
            hashed_products, ["scramble", "source_id"], "shuffled_rn"
        ).rows,
    }
    numbered = {
        name: add_row_numbers(df, ["source_id"], "rn").rows
        for name, df in key_maps.items()
    }
    return union_with_label("map_name", numbered).select(
        "map_name", "source_id", "rn", "shuffled_rn", "price"
    )
