"""The five reports as Spark SQL table functions, for analysts and BI tools.

    SELECT * FROM monthly_revenue_report(brand_id => 7, to_date => DATE '2025-03-31')

They are defined in the ``table_functions`` folder. Arguments are constant-folded into the plan, so
unused filters are optimized away and date ranges enable partition pruning.
"""

from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model.business import SEASON_LAST_DAY, SEASON_START
from orderloom.model.tables import BRAND, CATEGORY, CUSTOMER, SELLER
from orderloom.operators.frames import cross_join_summaries, union_with_label
from orderloom.operators.partitions import ORDER_MONTH
from orderloom.sources.tables import Source, open_tables

REPORT_FUNCTIONS = (
    "monthly_revenue_report",
    "daily_revenue_report",
    "seller_performance_report",
    "top_products_per_brand",
    "order_status_summary",
)
_HELPER_FUNCTIONS = (
    "report_orders_between",
    "report_revenue_orders",
    "report_lines_between",
    "report_product_lines",
)


def _with_partition_column(facts: DataFrame) -> DataFrame:
    """Add a null partition column if missing, so an unpartitioned table acts as a single default partition."""
    return (
        facts
        if ORDER_MONTH in facts.columns
        else facts.withColumn(ORDER_MONTH, F.lit(None).cast("date"))
    )


def register_report_functions(spark: SparkSession, source: Source) -> None:
    """Register the reports in this session as SQL table functions over the tables of ``source``."""
    tables = open_tables(spark, source)
    _with_partition_column(tables["shop_order"]).createOrReplaceTempView(
        "report_orders"
    )
    _with_partition_column(tables["order_item"]).createOrReplaceTempView("report_lines")
    tables["product"].createOrReplaceTempView("report_products")
    for name in (*_HELPER_FUNCTIONS, *REPORT_FUNCTIONS):
        spark.sql(
            (files(__package__) / "table_functions" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
        )


def call_report(spark: SparkSession, report: str, **arguments: Any) -> DataFrame:
    """Call a registered report through SQL with named arguments."""
    if report not in REPORT_FUNCTIONS or not all(
        name.isidentifier() for name in arguments
    ):
        raise ValueError(f"Not a report call: {report}({', '.join(arguments)})")
    named_args_sql = ", ".join(f"{name} => :{name}" for name in arguments)
    return spark.sql(f"SELECT * FROM {report}({named_args_sql})", args=arguments)


def filtered_revenue_report_from_sql(spark: SparkSession, source: Source) -> DataFrame:
    """Run the monthly report through SQL with each filter type, using the lowest id of each dimension.

    ``call_name`` identifies each call: one per filter, the three product filters combined, and a
    reversed date range, which matches no rows.
    """
    tables = open_tables(spark, source)
    register_report_functions(spark, tables)
    seller_id, brand_id, category_id, customer_id = cross_join_summaries(
        *[
            tables[t.name].agg(F.min(t.id_column).alias(t.id_column))
            for t in (SELLER, BRAND, CATEGORY, CUSTOMER)
        ]
    ).first()
    calls = {
        "seller": {"seller_id": seller_id},
        "brand": {"brand_id": brand_id},
        "category": {"category_id": category_id},
        "customer": {"customer_id": customer_id},
        "combined": {
            "seller_id": seller_id,
            "brand_id": brand_id,
            "category_id": category_id,
        },
        "reversed": {"from_date": SEASON_LAST_DAY, "to_date": SEASON_START},
    }
    return union_with_label(
        "call_name",
        {
            name: call_report(spark, "monthly_revenue_report", **arguments)
            for name, arguments in calls.items()
        },
    )
