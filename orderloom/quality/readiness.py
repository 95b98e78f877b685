"""Input validation to run before a large job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import InputNotReadyError
from orderloom.model.business import MAX_GENERATED_LINES
from orderloom.operators.frames import cross_join_summaries
from orderloom.sources.tables import Source, Tables, open_tables, stored_columns

# The dimension columns that queries and generators depend on.
REQUIRED_COLUMNS = {
    "shop_customer": ["customer_id"],
    "product": ["product_id", "seller_id", "brand_id", "category_id", "price"],
    "seller": ["seller_id"],
    "brand": ["brand_id"],
    "category": ["category_id"],
}


def get_priced_products(tables: Tables) -> DataFrame:
    return tables["product"].where(F.col("price") > 0)


def require_columns(tables: Tables, required_cols: Mapping[str, Sequence[str]]) -> None:
    """Raise ``InputNotReadyError`` listing any missing tables or, if all tables exist, any missing columns."""
    missing = [table_name for table_name in required_cols if table_name not in tables]
    if missing:
        raise InputNotReadyError(f"The input lacks these tables: {', '.join(missing)}")
    for table_name, columns in required_cols.items():
        existing_cols = stored_columns(tables, table_name)
        missing += [
            f"{table_name}.{column}"
            for column in columns
            if column not in existing_cols
        ]
    if missing:
        raise InputNotReadyError(f"The input lacks these columns: {', '.join(missing)}")


def require_rows(table_name: str, count: int) -> None:
    if count == 0:
        raise InputNotReadyError(f"{table_name} has no rows")


def require_priced_products(count: int) -> None:
    if count < MAX_GENERATED_LINES:
        raise InputNotReadyError(
            f"Only {count} products have a price; a full order takes {MAX_GENERATED_LINES}"
        )


def input_readiness(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer and priced product counts, or raise ``InputNotReadyError`` describing what is missing."""
    tables = open_tables(spark, source)
    require_columns(tables, REQUIRED_COLUMNS)
    counts = cross_join_summaries(
        tables["shop_customer"].agg(F.count("*").alias("customer_count")),
        get_priced_products(tables).agg(F.count("*").alias("valid_product_count")),
    )
    customer_count, valid_product_count = counts.first()
    require_rows("shop_customer", customer_count)
    require_priced_products(valid_product_count)
    return counts
