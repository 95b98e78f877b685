"""Load raw customer records from the dimension feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model.companions import CUSTOMER_LOGS
from orderloom.model.tables import CUSTOMER, DIMENSION_FEED
from orderloom.operators.conform import conform_payloads
from orderloom.operators.frames import union_all
from orderloom.operators.keys import get_next_id
from orderloom.operators.messages import (
    filter_by_target_table,
    get_unprocessed_messages,
)
from orderloom.operators.ordered import add_row_numbers
from orderloom.operators.rules import (
    REJECT_REASON,
    get_valid_rows,
    reject_duplicate_keys,
    get_rejected_rows,
)
from orderloom.sources.scratch import staged
from orderloom.sources.tables import Source, Target, open_for_merge

REGISTERED = CUSTOMER_LOGS.applied
QUARANTINE = CUSTOMER_LOGS.quarantine
DUPLICATE = "duplicate"


def register_customers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Insert new customers from raw records, and report each record as inserted, duplicate or invalid.

    The target's customer table is initialized from ``source``. Records are deduplicated by exact email match,
    keeping the first valid one. New ids continue from the highest existing id, in arrival order.
    """
    tables, warehouse = open_for_merge(spark, source, target)
    if CUSTOMER.name not in warehouse:
        with warehouse.change() as txn:
            txn.replace(CUSTOMER.name, tables[CUSTOMER.name])

    existing_df = warehouse[CUSTOMER.name]
    feed = filter_by_target_table(tables[DIMENSION_FEED.name], "customer")
    records = conform_payloads(
        get_unprocessed_messages(feed, warehouse, REGISTERED, QUARANTINE),
        CUSTOMER.fields[1:],
    )
    with staged(spark, records) as conformed_df, warehouse.change() as txn:
        validated_df = reject_duplicate_keys(
            conformed_df, ["email"], "feed_id", existing_df, DUPLICATE
        )
        txn.append(
            QUARANTINE,
            get_rejected_rows(validated_df).select(
                *DIMENSION_FEED.columns, REJECT_REASON
            ),
        )
        new_customers = get_valid_rows(validated_df).select(
            "feed_id", *CUSTOMER.columns[1:]
        )
        numbered = add_row_numbers(
            new_customers,
            ["feed_id"],
            "customer_id",
            get_next_id("customer_id", existing_df),
        )
        registered_df = txn.append(REGISTERED, numbered.rows)
        txn.append(CUSTOMER.name, registered_df)

    reject_outcome = F.when(F.col(REJECT_REASON) == DUPLICATE, DUPLICATE).otherwise(
        "invalid"
    )
    return union_all(
        [
            warehouse[REGISTERED].select(
                "feed_id", F.lit("inserted").alias("outcome"), *CUSTOMER.columns
            ),
            warehouse[QUARANTINE].select("feed_id", reject_outcome.alias("outcome")),
        ]
    )
