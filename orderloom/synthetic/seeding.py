"""Seed a warehouse with the synthetic dimension tables needed for fact generation."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import day_of, first_day_of_last_years
from orderloom.model.declarations import Table
from orderloom.model.tables import CATEGORY, DIMENSION_TIERS, DIMENSIONS
from orderloom.operators.frames import union_all, union_with_label
from orderloom.operators.resets import drop_dimensions
from orderloom.operators.rules import REJECT_REASON, validate_rows
from orderloom.quality.constraints import count_duplicate_keys
from orderloom.quality.readiness import input_readiness
from orderloom.session import run_concurrently
from orderloom.sources.tables import Source, Tables, Target, open_tables, open_target
from orderloom.synthetic import dimensions, settings
from orderloom.synthetic.settings import SEED, TODAY

_GENERATORS = {
    "brand": dimensions.generate_brands,
    "seller": dimensions.generate_sellers,
    "shop_customer": dimensions.generate_customers,
    "promotion": dimensions.generate_promotions,
    "product": dimensions.generate_products,
    "promotion_product": dimensions.generate_promotion_products,
}


def _expectations(today: date) -> dict[str, Column]:
    """Return per-table predicates that synthetic rows must satisfy in addition to the declared rules."""

    def is_within_years(column: str, years: int) -> Column:
        return day_of(column).between(first_day_of_last_years(today, years), today)

    created_this_year = day_of("created_at").between(
        dimensions.year_start(today), today
    )
    rating_in_range = F.col("rating").between(*settings.RATING_RANGE)
    discount_checks = [
        F.when(
            F.col("discount_type") == type_name,
            F.col("discount_value").between(*bounds),
        )
        for type_name, bounds in settings.DISCOUNT_RANGES.items()
    ]
    return {
        "brand": day_of("created_at").between(dimensions.decade_start(today), today),
        "category": created_this_year
        & ((F.col("level") == 1) == F.col("parent_category_id").isNull()),
        "seller": is_within_years("join_date", settings.MEMBERSHIP_YEARS)
        & F.col("seller_type").isin(*settings.SELLER_TYPES)
        & rating_in_range
        & (F.col("country") == settings.HOME_COUNTRY),
        "shop_customer": is_within_years("created_at", settings.MEMBERSHIP_YEARS),
        "promotion": F.col("promotion_name").endswith(
            F.concat(F.lit("#"), "promotion_id")
        )
        & F.col("promotion_type").isin(*settings.PROMOTION_TYPES)
        & is_within_years("start_date", settings.PROMOTION_YEARS)
        & F.date_diff("end_date", "start_date").between(*settings.PROMOTION_DAYS)
        & F.coalesce(*discount_checks),
        "product": F.col("price").between(*settings.PRICE_RANGE) & rating_in_range,
        "promotion_product": created_this_year,
    }


def audit_seeded_table(tables: Tables, table: Table, expectation: Column) -> DataFrame:
    """Return ``row_count``, ``min_id``, ``max_id`` and ``bad_rows`` (validation failures plus duplicate keys)."""
    df = tables[table.name]
    row_stats = validate_rows(df, table, tables).agg(
        F.count("*").alias("row_count"),
        F.min(table.id_column).alias("min_id"),
        F.max(table.id_column).alias("max_id"),
        F.count_if(F.col(REJECT_REASON).isNotNull() | ~expectation).alias("bad_rows"),
    )
    duplicate_counts = [
        count_duplicate_keys(df, key.columns).selectExpr("surplus_rows AS bad_rows")
        for key in table.unique_keys
    ]
    return union_all([row_stats, *duplicate_counts]).agg(
        *[F.sum(column).alias(column) for column in row_stats.columns]
    )


def seed_dimension_tables(
    spark: SparkSession,
    source: Source | None = None,
    target: Target = None,
    *,
    sizes: Mapping[str, int] | None = None,
    seed: int = SEED,
    today: date = TODAY,
    reset: bool = True,
) -> DataFrame:
    """Generate, write and audit all seven dimension tables in dependency order.

    A table not listed in ``sizes`` uses the row count of the matching ``source`` table, or a default size.
    With ``reset``, all tables are recreated, which fails if the target contains facts; otherwise only missing
    tables are created. Nothing is committed unless there is enough data to generate orders.
    """
    tables = open_tables(spark, {} if source is None else source)
    warehouse = open_target(spark, target)
    with warehouse.change() as txn:

        def seed_table(table: Table) -> None:
            if table is CATEGORY:
                df = dimensions.generate_categories(
                    spark, tables, seed=seed, today=today
                )
            else:
                count = dimensions.resolve_row_count(
                    tables, table, (sizes or {}).get(table.name)
                )
                df = _GENERATORS[table.name](
                    spark, txn, count=count, seed=seed, today=today
                )
            txn.replace(table.name, df)

        if reset:
            drop_dimensions(txn)
        for tier in DIMENSION_TIERS:
            run_concurrently(
                spark, seed_table, [table for table in tier if table.name not in txn]
            )
        input_readiness(spark, txn)

    expectations = _expectations(today)
    audits = {
        table.name: audit_seeded_table(warehouse, table, expectations[table.name])
        for table in DIMENSIONS
    }
    return union_with_label("table_name", audits)
