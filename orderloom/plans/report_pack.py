"""Publish the five reports for a period as tables in a single transaction."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import money_or_zero
from orderloom.model.business import (
    FOCUS_LAST_DAY,
    FOCUS_START,
    SEASON_LAST_DAY,
    SEASON_START,
)
from orderloom.operators.frames import union_with_label
from orderloom.reports.sql_functions import (
    REPORT_FUNCTIONS,
    call_report,
    register_report_functions,
)
from orderloom.session import run_concurrently
from orderloom.sources.tables import Source, Tables, Target, open_tables, open_target
from orderloom.sources.warehouse import Draft

PACK_TOP_N = 5


def build_report_arguments(
    from_date: date = SEASON_START,
    to_date: date = SEASON_LAST_DAY,
    daily_from: date = FOCUS_START,
    daily_to: date = FOCUS_LAST_DAY,
    top_n: int = PACK_TOP_N,
) -> dict[str, dict[str, Any]]:
    """Return the keyword arguments for each report in the pack, keyed by report name."""
    period = {"from_date": from_date, "to_date": to_date}
    return {
        **dict.fromkeys(REPORT_FUNCTIONS, period),
        "daily_revenue_report": {"from_date": daily_from, "to_date": daily_to},
        "top_products_per_brand": {**period, "top_n": top_n},
    }


def write_reports(
    txn: Draft, tables: Tables, report_args: Mapping[str, Mapping[str, Any]]
) -> None:
    """Run each report through SQL and overwrite the table of the same name with its result."""
    spark = txn.spark
    register_report_functions(spark, tables)
    results = {
        name: call_report(spark, name, **kwargs) for name, kwargs in report_args.items()
    }
    run_concurrently(spark, lambda name: txn.replace(name, results[name]), results)


def _summarise(report_df: DataFrame) -> DataFrame:
    amount_col = "revenue" if "revenue" in report_df.columns else "total_amount"
    return report_df.agg(
        F.count("*").alias("row_count"),
        money_or_zero(F.sum(amount_col)).alias("amount"),
    )


def publish_report_pack(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    from_date: date = SEASON_START,
    to_date: date = SEASON_LAST_DAY,
    daily_from: date = FOCUS_START,
    daily_to: date = FOCUS_LAST_DAY,
    top_n: int = PACK_TOP_N,
) -> DataFrame:
    """Register the five reports as SQL functions, publish their results, and return each one's row count and total."""
    warehouse = open_target(spark, target)
    report_args = build_report_arguments(
        from_date, to_date, daily_from, daily_to, top_n
    )
    with warehouse.change() as txn:
        write_reports(txn, open_tables(spark, source), report_args)
    return union_with_label(
        "report_name", {name: _summarise(warehouse[name]) for name in report_args}
    )
