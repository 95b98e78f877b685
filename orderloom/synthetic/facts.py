"""Generators for orders and order lines that reference existing customers and products."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import InputNotReadyError
from orderloom.functions.dates import day_of, month_of, seconds
from orderloom.functions.draws import SECONDS_PER_DAY, SeededRandom
from orderloom.functions.fingerprints import checksum
from orderloom.functions.money import sum_money
from orderloom.loading.batches import (
    ORDERS_PER_BATCH,
    WAVE_BATCHES,
    IdRange,
    begin_load,
    resume_load,
    get_unfinished_load,
)
from orderloom.loading.totals import with_totals_from_lines
from orderloom.model.business import MAX_GENERATED_LINES, SEASON_END, SEASON_START
from orderloom.model.tables import LINE, ORDER
from orderloom.operators.keys import next_id_property
from orderloom.operators.ordered import NumberedRows, add_row_numbers
from orderloom.operators.rules import REJECT_REASON, validate_rows
from orderloom.operators.sales_lines import ORDER_KEY
from orderloom.operators.tasks import compute_task_count
from orderloom.quality.readiness import (
    get_priced_products,
    require_priced_products,
    require_rows,
)
from orderloom.sources.tables import (
    Source,
    Tables,
    Target,
    is_read_from,
    open_tables,
    open_target,
)
from orderloom.synthetic import settings
from orderloom.synthetic.dimensions import (
    project_to_schema,
    id_range,
    resolve_row_count,
)
from orderloom.synthetic.positions import index_by_position, pick
from orderloom.synthetic.settings import MIN_GENERATED_LINES, SEED


def _index_candidate_customers(tables: Tables) -> NumberedRows:
    customers = index_by_position(tables["shop_customer"], "customer_id")
    require_rows("shop_customer", customers.count)
    return customers


def _index_candidate_products(tables: Tables) -> NumberedRows:
    products = index_by_position(get_priced_products(tables), "product_id", "price")
    require_priced_products(products.count)
    return products


def _order_day() -> Column:
    """Assign orders to the season's days round-robin, so any number of orders is evenly distributed."""
    day_offset = (F.col("order_id") - 1) % (SEASON_END - SEASON_START).days
    return F.date_add(F.lit(SEASON_START), day_offset.cast("int"))


def _order_date(seed: int) -> Column:
    time_of_day = SeededRandom(seed, ORDER.name, "order_id").integer(
        "time", 0, SECONDS_PER_DAY - 1
    )
    return _order_day().cast("timestamp_ntz") + seconds(time_of_day)


def _build_orders(ids: DataFrame, customers: NumberedRows, seed: int) -> DataFrame:
    rng = SeededRandom(seed, ORDER.name, "order_id")
    order_date = _order_date(seed)
    return project_to_schema(
        pick(ids, customers, rng.integer("customer", 0, customers.count - 1)),
        ORDER,
        order_date=order_date,
        status=rng.weighted_choice("status", settings.STATUS_WEIGHTS),
        total_amount=F.lit(0),
        created_at=order_date
        + seconds(rng.integer("delay", *settings.ORDER_ENTRY_DELAY_SECONDS)),
    )


def _build_order_lines(
    orders: DataFrame, products: NumberedRows, seed: int, first_id: int
) -> NumberedRows:
    """Build lines for ``orders``, assigning sequential ids from ``first_id`` in ``order_id`` order."""
    order_rng = SeededRandom(seed, LINE.name, "order_id")
    line_count = order_rng.integer("lines", MIN_GENERATED_LINES, MAX_GENERATED_LINES)
    line_slots = orders.select(
        *ORDER_KEY, F.explode(F.sequence(F.lit(0), line_count - 1)).alias("slot")
    )
    numbered = add_row_numbers(
        line_slots, ["order_id", "slot"], LINE.id_column, first_id
    )

    # Select products with a fixed stride modulo the product count. The stride is capped so that an
    # order never completes a full cycle, which keeps its products distinct.
    stride = order_rng.integer(
        "step", 1, (products.count - 1) // (MAX_GENERATED_LINES - 1)
    )
    position = (
        order_rng.integer("start", 0, products.count - 1) + F.col("slot") * stride
    ) % products.count
    line_rng = SeededRandom(seed, LINE.name, "order_id", "slot")
    quantity = line_rng.integer("quantity", *settings.QUANTITY_RANGE).cast("int")
    lines = project_to_schema(
        pick(numbered.rows, products, position),
        LINE,
        quantity=quantity,
        unit_price=F.col("price"),
        subtotal=quantity * F.col("price"),
        created_at=F.col("order_date")
        + seconds(line_rng.integer("delay", *settings.LINE_ENTRY_DELAY_SECONDS)),
    )
    return NumberedRows(lines, numbered.count)


def generate_orders(
    spark: SparkSession, source: Source, *, count: int | None = None, seed: int = SEED
) -> DataFrame:
    """Generate the season's order headers for the source's customers, with fixed status weights and a total of 0.

    Increasing ``count`` adds rows without changing the others. It defaults to the source's order count.
    """
    tables = open_tables(spark, source)
    ids = id_range(spark, ORDER, 1, resolve_row_count(tables, ORDER, count) + 1)
    return _build_orders(ids, _index_candidate_customers(tables), seed)


def generate_order_items(
    spark: SparkSession, source: Source, *, seed: int = SEED
) -> DataFrame:
    """Generate two to five lines per source order, each for a distinct product at list price."""
    tables = open_tables(spark, source)
    if tables[ORDER.name].isEmpty():
        raise InputNotReadyError("shop_order has no rows")
    return _build_order_lines(
        tables[ORDER.name], _index_candidate_products(tables), seed, first_id=1
    ).rows


def audit_generated_facts(facts: Tables, dimensions: Tables) -> DataFrame:
    """Return monthly order and line counts and totals, plus the number of orders that violate generator invariants."""
    prices = get_priced_products(dimensions).select("product_id", "price")
    is_invalid_line = F.col(REJECT_REASON).isNotNull() | ~F.col(
        "unit_price"
    ).eqNullSafe(F.col("price"))
    line_stats = (
        validate_rows(facts[LINE.name], LINE, {})
        .join(prices, "product_id", "left")
        .withColumn(
            "is_bad",
            is_invalid_line | ~F.col("quantity").between(*settings.QUANTITY_RANGE),
        )
        .repartition(compute_task_count(facts[LINE.name]), *ORDER_KEY)
        .groupBy(ORDER_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("product_id").alias("products"),
            sum_money("subtotal").alias("line_value"),
            F.bool_or("is_bad").alias("has_bad_line"),
        )
    )
    is_valid_order = (
        F.col(REJECT_REASON).isNull()
        & (day_of("order_date") == _order_day())
        & F.col("lines").between(MIN_GENERATED_LINES, MAX_GENERATED_LINES)
        & (F.col("products") == F.col("lines"))
        & (F.col("total_amount") == F.col("line_value"))
        & ~F.col("has_bad_line")
    )
    return (
        validate_rows(facts[ORDER.name], ORDER, dimensions)
        .join(line_stats, ORDER_KEY, "full")
        .groupBy(month_of("order_date").alias("month_start"))
        .agg(
            F.count("status").alias("order_count"),
            F.sum("lines").alias("line_count"),
            sum_money("total_amount").alias("gross_value"),
            sum_money("line_value").alias("line_value"),
            (F.count("*") - F.count_if(is_valid_order)).alias("bad_orders"),
        )
    )


def generate_order_facts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    count: int | None = None,
    seed: int = SEED,
    batch_size: int = ORDERS_PER_BATCH,
    max_batches: int | None = None,
) -> DataFrame:
    """Write ``count`` synthetic orders with their lines and matching totals, and return a monthly audit.

    A new run truncates both fact tables. Each batch is committed atomically, and a run that was interrupted
    or limited by ``max_batches`` resumes where it left off. Batching and resuming do not affect the generated
    rows. Changing the count, seed, customers or products starts a new run.
    """
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    customers = _index_candidate_customers(tables)
    products = _index_candidate_products(tables)
    unfinished_load = get_unfinished_load(warehouse)
    if (
        unfinished_load
        and count is None
        and ORDER.name in tables
        and is_read_from(warehouse, tables, ORDER.name)
    ):
        if unfinished_load["job"] != "generate":
            raise InputNotReadyError(
                f"The orders in {warehouse.root} are only partly written, so they give no count"
            )
        count = unfinished_load["count"]
    count = resolve_row_count(tables, ORDER, count)
    parent_checksums = [checksum(parent.rows) for parent in (customers, products)]
    load_identity = {
        "job": "generate",
        "count": count,
        "seed": seed,
        "parents": parent_checksums,
    }
    if load_identity != unfinished_load:
        with warehouse.change() as txn:
            batches = [
                (start, min(start + batch_size, count + 1))
                for start in range(1, count + 1, batch_size)
            ]
            begin_load(txn, load_identity, batches, ORDER.schema)

    def build_lines_for_range(ids: IdRange) -> DataFrame:
        orders = id_range(spark, ORDER, *ids).withColumn(
            "order_date", _order_date(seed)
        )
        return _build_order_lines(
            orders,
            products,
            seed,
            first_id=warehouse.notes[next_id_property(LINE.id_column)],
        ).rows

    def build_orders_for_range(ids: IdRange, lines: DataFrame) -> DataFrame:
        return with_totals_from_lines(
            _build_orders(id_range(spark, ORDER, *ids), customers, seed), lines
        )

    # Each wave of batches scans all customers and products. Giving a wave at least that many orders keeps
    # the total scan cost linear.
    batches_per_wave = max(
        WAVE_BATCHES, ceil((customers.count + products.count) / batch_size)
    )
    resume_load(
        warehouse,
        build_lines_for_range,
        build_orders_for_range,
        batches_per_wave,
        max_batches,
    )
    return audit_generated_facts(warehouse, tables).orderBy("month_start")
