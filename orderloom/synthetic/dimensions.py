"""Generators for the seven dimension tables.

Ids run from 1 to ``count``. If ``count`` is omitted, a generator uses the row count of the source table with
the same name, or a default size if there is none. Pass ``{}`` as the source to generate from scratch.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import InputNotReadyError
from orderloom.functions.dates import first_day_of_last_years
from orderloom.functions.draws import SeededRandom
from orderloom.functions.money import CENT
from orderloom.model.declarations import Table
from orderloom.model.tables import (
    BRAND,
    CATEGORY,
    CUSTOMER,
    PRODUCT,
    PROMOTION,
    PROMOTION_PRODUCT,
    SELLER,
)
from orderloom.operators.frames import create_literal_df
from orderloom.operators.ordered import NumberedRows, add_row_numbers
from orderloom.quality.readiness import require_rows
from orderloom.session import run_concurrently
from orderloom.sources.tables import Source, Tables, open_tables
from orderloom.synthetic import settings
from orderloom.synthetic.positions import index_by_position, pick
from orderloom.synthetic.settings import SEED, TODAY

ROWS_PER_TASK = 5_000_000
SHUFFLE_PASSES = 4


def id_range(spark: SparkSession, table: Table, start: int, end: int) -> DataFrame:
    """Return the ids from ``start`` (inclusive) to ``end`` (exclusive), in partitions of bounded size."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (end - start) // ROWS_PER_TASK
    )
    return spark.range(start, end, numPartitions=num_partitions).toDF(table.id_column)


def resolve_row_count(tables: Tables, table: Table, count: int | None) -> int:
    if count is not None:
        return count
    return (
        tables[table.name].count()
        if table.name in tables
        else settings.DEFAULT_SIZES[table.name]
    )


def project_to_schema(df: DataFrame, table: Table, **overrides: Column) -> DataFrame:
    """Select and cast the table's columns in schema order, preferring ``overrides`` to the columns of ``df``."""
    return df.select(
        [
            overrides.get(f.name, F.col(f.name)).cast(f.type).alias(f.name)
            for f in table.fields
        ]
    )


def decade_start(today: date) -> date:
    return date(today.year - today.year % 10, 1, 1)


def year_start(today: date) -> date:
    return date(today.year, 1, 1)


def _init_generator(
    spark: SparkSession, source: Source, table: Table, count: int | None, seed: int
) -> tuple[DataFrame, SeededRandom]:
    ids = id_range(
        spark, table, 1, resolve_row_count(open_tables(spark, source), table, count) + 1
    )
    return ids, SeededRandom(seed, table.name, table.id_column)


def _generate_name(rng: SeededRandom, parts: Sequence[Sequence[str]]) -> Column:
    return F.concat_ws(
        " ", *[rng.choice(f"name {index}", words) for index, words in enumerate(parts)]
    )


def _index_parent_ids(
    spark: SparkSession, tables: Tables, *parents: Table
) -> list[NumberedRows]:
    return run_concurrently(
        spark,
        lambda parent: index_by_position(tables[parent.name], parent.id_column),
        parents,
    )


def generate_brands(
    spark: SparkSession,
    source: Source,
    *,
    count: int | None = None,
    seed: int = SEED,
    today: date = TODAY,
) -> DataFrame:
    """Generate brands with a random country and a creation time in the current decade."""
    ids, rng = _init_generator(spark, source, BRAND, count, seed)
    return project_to_schema(
        ids,
        BRAND,
        brand_name=_generate_name(rng, settings.COMPANY_NAME_PARTS),
        country=rng.choice("country", settings.BRAND_COUNTRIES),
        created_at=rng.time("created", decade_start(today), today),
    )


def generate_sellers(
    spark: SparkSession,
    source: Source,
    *,
    count: int | None = None,
    seed: int = SEED,
    today: date = TODAY,
) -> DataFrame:
    """Generate domestic sellers with a recent join date and a rating in ``RATING_RANGE``."""
    ids, rng = _init_generator(spark, source, SELLER, count, seed)
    return project_to_schema(
        ids,
        SELLER,
        seller_name=_generate_name(rng, settings.COMPANY_NAME_PARTS),
        join_date=rng.day(
            "joined", first_day_of_last_years(today, settings.MEMBERSHIP_YEARS), today
        ),
        seller_type=rng.choice("type", settings.SELLER_TYPES),
        rating=rng.decimal("rating", *settings.RATING_RANGE, scale=1),
        country=F.lit(settings.HOME_COUNTRY),
    )


def generate_customers(
    spark: SparkSession,
    source: Source,
    *,
    count: int | None = None,
    seed: int = SEED,
    today: date = TODAY,
) -> DataFrame:
    """Generate domestic customers. Emails are derived from the id, so they are unique at any scale."""
    ids, rng = _init_generator(spark, source, CUSTOMER, count, seed)
    created_at = rng.time(
        "created", first_day_of_last_years(today, settings.MEMBERSHIP_YEARS), today
    )
    return project_to_schema(
        ids,
        CUSTOMER,
        customer_name=_generate_name(rng, settings.PERSON_NAME_PARTS),
        email=F.format_string("customer_%07d@example.com", "customer_id"),
        phone=F.lpad(rng.integer("phone", 0, 999_999_999).cast("string"), 10, "0"),
        join_date=created_at,
        country=F.lit(settings.HOME_COUNTRY),
        created_at=created_at,
        is_active=rng.chance("active", settings.ACTIVE_CUSTOMER_PERCENT),
    )


def generate_promotions(
    spark: SparkSession,
    source: Source,
    *,
    count: int | None = None,
    seed: int = SEED,
    today: date = TODAY,
) -> DataFrame:
    """Generate numbered promotions with a percentage or fixed-amount discount."""
    ids, rng = _init_generator(spark, source, PROMOTION, count, seed)
    campaign = F.lit(list(settings.CAMPAIGN_NAMES))[
        (F.col("promotion_id") - 1) % len(settings.CAMPAIGN_NAMES)
    ]
    discount_type = rng.choice("discount type", list(settings.DISCOUNT_RANGES))
    discount_cases = [
        F.when(discount_type == type_name, rng.decimal("discount", *bounds, scale=2))
        for type_name, bounds in settings.DISCOUNT_RANGES.items()
    ]
    start_date = rng.day(
        "start", first_day_of_last_years(today, settings.PROMOTION_YEARS), today
    )
    return project_to_schema(
        ids,
        PROMOTION,
        promotion_name=F.concat_ws(" #", campaign, "promotion_id"),
        promotion_type=rng.choice("type", settings.PROMOTION_TYPES),
        discount_type=discount_type,
        discount_value=F.coalesce(*discount_cases),
        start_date=start_date,
        end_date=F.date_add(
            start_date, rng.integer("length", *settings.PROMOTION_DAYS).cast("int")
        ),
    )


def _build_default_category_tree(spark: SparkSession) -> DataFrame:
    root_ids = {
        name: category_id for category_id, name in enumerate(settings.DEFAULT_TAXONOMY)
    }
    nodes = [(name, None) for name in root_ids]
    nodes += [
        (child, root_ids[root])
        for root, children in settings.DEFAULT_TAXONOMY.items()
        for child in children
    ]
    rows = [(category_id, *node) for category_id, node in enumerate(nodes)]
    return create_literal_df(
        spark, rows, "category_id long, category_name string, parent_category_id long"
    )


def generate_categories(
    spark: SparkSession, source: Source, *, seed: int = SEED, today: date = TODAY
) -> DataFrame:
    """Copy the source's category tree, or the default one, and assign new ids with root categories first.

    Names are not truncated, and an orphaned child stays at level 2 with a null parent id. The seeding audit
    counts both overlong names and orphans as bad rows.
    """
    tables = open_tables(spark, source)
    tree = (
        tables[CATEGORY.name]
        if CATEGORY.name in tables
        else _build_default_category_tree(spark)
    )
    nodes = tree.select("category_id", "category_name", "parent_category_id").toDF(
        "old_id", "name", "old_parent"
    )
    nodes_with_level = nodes.withColumn(
        "level", F.when(F.col("old_parent").isNull(), 1).otherwise(2)
    )
    renumbered = add_row_numbers(
        nodes_with_level, ["level", "old_id"], "category_id"
    ).rows
    parent_id_lookup = renumbered.select("old_id", "category_id").toDF(
        "old_parent", "parent_category_id"
    )
    return project_to_schema(
        renumbered.join(parent_id_lookup, "old_parent", "left"),
        CATEGORY,
        category_name=F.col("name"),
        created_at=SeededRandom(seed, CATEGORY.name, "category_id").time(
            "created", year_start(today), today
        ),
    )


def generate_products(
    spark: SparkSession,
    source: Source,
    *,
    count: int | None = None,
    seed: int = SEED,
    today: date = TODAY,
) -> DataFrame:
    """Generate products that each reference a random category, brand and seller from the source."""
    tables = open_tables(spark, source)
    count = resolve_row_count(tables, PRODUCT, count)
    df, rng = _init_generator(spark, tables, PRODUCT, count, seed)
    parents = (CATEGORY, BRAND, SELLER)
    for parent, parent_ids in zip(parents, _index_parent_ids(spark, tables, *parents)):
        if count:
            require_rows(parent.name, parent_ids.count)
        df = pick(df, parent_ids, rng.integer(parent.name, 0, parent_ids.count - 1))

    price_cents = rng.integer("price", *[100 * bound for bound in settings.PRICE_RANGE])
    min_discount_price_cents = F.ceil(
        price_cents * settings.LOWEST_DISCOUNT_PRICE_PERCENT * CENT
    ).cast("long")
    return project_to_schema(
        df,
        PRODUCT,
        product_name=_generate_name(rng, settings.PRODUCT_NAME_PARTS),
        price=price_cents * CENT,
        discount_price=rng.integer(
            "discount price", min_discount_price_cents, price_cents
        )
        * CENT,
        stock_qty=rng.integer("stock", *settings.STOCK_RANGE),
        rating=rng.decimal("rating", *settings.RATING_RANGE, scale=1),
        created_at=rng.time(
            "created", first_day_of_last_years(today, settings.CATALOGUE_YEARS), today
        ),
        is_active=rng.chance("active", settings.ACTIVE_PRODUCT_PERCENT),
    )


def generate_promotion_products(
    spark: SparkSession,
    source: Source,
    *,
    count: int | None = None,
    seed: int = SEED,
    today: date = TODAY,
) -> DataFrame:
    """Generate exactly ``count`` distinct pairs of the source's promotions and products.

    Each id maps to a cell in the promotion-by-product grid, and a Feistel network permutes the cells. The
    permutation is a bijection, so pairs are unique without materializing the cross join.
    """
    tables = open_tables(spark, source)
    promotions, products = _index_parent_ids(spark, tables, PROMOTION, PRODUCT)
    if count is None and PROMOTION_PRODUCT.name in tables:
        source_pairs = (
            tables[PROMOTION_PRODUCT.name]
            .select("promotion_id", "product_id")
            .distinct()
        )
        count = (
            source_pairs.join(promotions.rows, "promotion_id")
            .join(products.rows, "product_id")
            .count()
        )
    count = resolve_row_count(tables, PROMOTION_PRODUCT, count)
    if count > promotions.count * products.count:
        raise InputNotReadyError(
            f"{promotions.count} promotions and {products.count} products do not make {count} pairs"
        )

    ids, rng = _init_generator(spark, tables, PROMOTION_PRODUCT, count, seed)
    cell_index = F.col("promo_product_id") - 1
    height = max(promotions.count, 1)
    width = max(products.count, 1)
    cells = ids.withColumns(
        {
            "row": cell_index % height,
            "column": F.call_function("div", cell_index, F.lit(height)),
        }
    )
    for pass_index in range(SHUFFLE_PASSES):
        for target_col, key_col, size in (
            ("column", "row", width),
            ("row", "column", height),
        ):
            shift = SeededRandom(seed, PROMOTION_PRODUCT.name, key_col).integer(
                f"{target_col} {pass_index}", 0, size - 1
            )
            cells = cells.withColumn(target_col, (F.col(target_col) + shift) % size)
    pairs = pick(pick(cells, promotions, F.col("row")), products, F.col("column"))
    return project_to_schema(
        pairs,
        PROMOTION_PRODUCT,
        created_at=rng.time("created", year_start(today), today),
    )
