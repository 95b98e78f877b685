"""Message logs for deduplication, partitioned by arrival day so that lookups stay cheap as they grow.

A redelivered message keeps its original ``received_at``. A batch therefore only reads the log partitions for
its own arrival days, whereas streaming state would have to retain every message indefinitely.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import day_of
from orderloom.operators.partitions import rebalance_for_write, collect_partition_values
from orderloom.sources.warehouse import Draft

ARRIVAL_DAY = "arrival_day"


def collect_arrival_days(
    messages: DataFrame, margin: timedelta = timedelta()
) -> list[date]:
    """Return the distinct dates covered by each message's ``received_at``, plus or minus ``margin``."""
    start_date, end_date = (
        (F.col("received_at") + offset).cast("date") for offset in (-margin, margin)
    )
    return collect_partition_values(
        messages, F.explode(F.sequence(start_date, end_date))
    )


def select_dedup_keys(messages: DataFrame) -> DataFrame:
    """Select the columns needed to detect duplicate messages."""
    return messages.select("feed_id", "received_at")


def _with_arrival_day(messages: DataFrame) -> DataFrame:
    return messages.withColumn(ARRIVAL_DAY, day_of("received_at"))


def create_log(txn: Draft, log_table: str, messages: DataFrame) -> None:
    txn.create(log_table, _with_arrival_day(messages).schema, ARRIVAL_DAY)


def deduplicate_against_log(
    txn: Draft, log_table: str, messages: DataFrame
) -> DataFrame:
    """Return the distinct messages that are not already in the log."""
    return messages.distinct().join(
        txn.read_partitions(log_table, collect_arrival_days(messages)),
        "feed_id",
        "left_anti",
    )


def append_to_log(txn: Draft, log_table: str, messages: DataFrame) -> DataFrame:
    return txn.append(
        log_table,
        rebalance_for_write(_with_arrival_day(messages), ARRIVAL_DAY, ["received_at"]),
    )
