"""Load raw product records from the dimension feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model.companions import PRODUCT_LOGS
from orderloom.model.tables import DIMENSION_FEED, PRODUCT
from orderloom.operators.conform import conform_payloads
from orderloom.operators.messages import (
    route_rejected_messages,
    filter_by_target_table,
    get_unapplied_updates,
    get_latest_per_key,
    get_unprocessed_messages,
    union_pending_messages,
)
from orderloom.operators.rules import (
    REJECT_REASON,
    get_valid_rows,
    revalidate_rows,
    get_rejected_rows,
)
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Source, Target, open_for_merge, open_tables

VERSION_ORDER_COLUMNS = ["received_at", "feed_id"]


def conform_product_records(spark: SparkSession, source: Source) -> DataFrame:
    """Parse raw product records into typed rows, reporting type, length or nullability violations.

    All product columns are null for a rejected record. Value ranges and foreign keys are not validated here.
    """
    messages = filter_by_target_table(
        open_tables(spark, source)[DIMENSION_FEED.name], "product"
    ).distinct()
    is_valid = F.col(REJECT_REASON).isNull()
    product_columns = [
        F.when(is_valid, F.col(column)).alias(column) for column in PRODUCT.columns
    ]
    return conform_payloads(messages, PRODUCT.fields).select(
        "feed_id", *product_columns, REJECT_REASON
    )


def upsert_product_catalog(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Upsert raw product records into the catalogue, keeping the latest valid version of each product.

    The target catalogue is initialised from ``source``. Returns the catalogue with the ``outcome`` of each product's
    last applied record: ``inserted`` or ``replaced``, or ``kept`` if none was applied. A record that fails only on an
    unknown category, brand or seller stays pending and is retried on each subsequent run.
    """
    tables, warehouse = open_for_merge(spark, source, target)
    existing_products = tables[PRODUCT.name]
    feed = union_pending_messages(
        filter_by_target_table(tables[DIMENSION_FEED.name], "product"),
        warehouse,
        PRODUCT_LOGS,
    )
    messages = get_unprocessed_messages(feed, warehouse, PRODUCT_LOGS.quarantine)
    parent_tables = {fk.parent: tables[fk.parent] for fk in PRODUCT.foreign_keys}
    validated = revalidate_rows(
        conform_payloads(messages, PRODUCT.fields), PRODUCT, parent_tables
    )

    with staged(spark, validated) as staged_messages, warehouse.change() as txn:
        route_rejected_messages(
            txn,
            PRODUCT_LOGS,
            PRODUCT,
            get_rejected_rows(staged_messages).select(
                *DIMENSION_FEED.columns, REJECT_REASON
            ),
        )
        valid_records = get_valid_rows(staged_messages).select(
            *VERSION_ORDER_COLUMNS, *PRODUCT.columns
        )
        updates = get_unapplied_updates(
            valid_records,
            warehouse.get(PRODUCT_LOGS.applied),
            "product_id",
            VERSION_ORDER_COLUMNS,
        )
        existing_ids = existing_products.select(
            "product_id", F.lit("replaced").alias("outcome")
        )
        classified = updates.join(existing_ids, "product_id", "left").fillna(
            {"outcome": "inserted"}
        )
        applied = txn.append(PRODUCT_LOGS.applied, classified)
        unchanged_products = existing_products.join(applied, "product_id", "left_anti")
        txn.replace(
            PRODUCT.name,
            unchanged_products.unionByName(applied.select(PRODUCT.columns)),
        )

    outcomes = warehouse[PRODUCT_LOGS.applied].select(
        "product_id", *VERSION_ORDER_COLUMNS, "outcome"
    )
    latest_outcomes = get_latest_per_key(
        outcomes, "product_id", VERSION_ORDER_COLUMNS
    ).drop(*VERSION_ORDER_COLUMNS)
    return (
        warehouse[PRODUCT.name]
        .join(latest_outcomes, "product_id", "left")
        .fillna({"outcome": "kept"})
    )
