"""The eight sales queries as a suite, and the proof that partitioning changes none of their answers."""

from collections import ChainMap
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.layout.monthly import migrate_facts
from orderloom.model.tables import FACTS
from orderloom.operators.frames import compare_rows, union_with_label
from orderloom.operators.resets import drop_tables_before_copy
from orderloom.reports import sales
from orderloom.session import run_concurrently
from orderloom.sources.tables import Source, Tables, Target, open_tables, open_target
from orderloom.sources.warehouse import Draft

SALES_QUERIES = (
    sales.revenue_per_month,
    sales.orders_by_seller_and_date,
    sales.items_by_product,
    sales.highest_value_order,
    sales.top_products_by_quantity,
    sales.seller_sales_in_period,
    sales.product_monthly_revenue,
    sales.products_sold_per_seller,
)


def write_sales_queries(
    draft: Draft, tables: Tables, suffix: str = ""
) -> dict[str, DataFrame]:
    """Write each query's result as the table ``<query><suffix>``, and return the results by query."""

    def write(query: Callable[..., DataFrame]) -> tuple[str, DataFrame]:
        return query.__name__, draft.replace(
            query.__name__ + suffix, query(draft.spark, tables)
        )

    return dict(run_concurrently(draft.spark, write, SALES_QUERIES))


def query_suite_on_both_layouts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Run the sales queries on the flat facts and on a partitioned copy, save and compare the results."""
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    with warehouse.change() as draft:
        drop_tables_before_copy(draft, tables, FACTS)
        flat = write_sales_queries(draft, tables, "_flat")
        migrate_facts(draft, tables)
        by_month = ChainMap({fact.name: draft[fact.name] for fact in FACTS}, tables)
        partitioned = write_sales_queries(draft, by_month, "_partitioned")
    comparisons = union_with_label(
        "query_name",
        {query: compare_rows(flat[query], partitioned[query]) for query in flat},
    )
    return comparisons.withColumnsRenamed(
        {"left_rows": "flat_rows", "right_rows": "partitioned_rows"}
    )
