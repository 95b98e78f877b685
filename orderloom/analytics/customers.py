"""Customer analytics: RFM scoring, cohort retention and identity resolution."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import day_of, month_of
from orderloom.functions.money import to_money, sum_money, percent_of
from orderloom.model.business import SEASON_END
from orderloom.operators.components import connected_components
from orderloom.operators.ordered import OrderedRows
from orderloom.operators.partitions import filter_by_date_range
from orderloom.operators.sales_lines import has_revenue_status
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, Tables, open_tables

MAX_SCORE = 5


def purchase_summaries(tables: Tables, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``spend`` per customer from revenue orders before ``as_of``."""
    return (
        filter_by_date_range(tables["shop_order"], end=as_of)
        .where(has_revenue_status())
        .groupBy("customer_id")
        .agg(
            F.date_diff(F.lit(as_of), F.max(day_of("order_date"))).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            sum_money("total_amount").alias("spend"),
        )
    )


def _compute_quintile_scores(
    customers: DataFrame, metrics: dict[str, Column]
) -> dict[str, Column]:
    """Build a quintile score for each metric: 1 + floor(5 * fraction of customers with a strictly lower value).

    Only the lower bound of each quintile is needed, and the bounds are computed from value frequencies.
    This avoids sorting or joining the customer rows.
    """
    values = customers.select(
        [to_money(metric).alias(name) for name, metric in metrics.items()]
    )
    frequencies = (
        values.unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    ranked = (
        OrderedRows.sort(frequencies, ["merit"], ["name"])
        .with_running_sum("reached", F.col("count"))
        .rows
    )
    quintile = F.call_function(
        "div",
        (F.col("reached") - F.col("count")) * MAX_SCORE,
        F.lit(max(customers.count(), 1)),
    )
    scores = {name: F.lit(1) for name in metrics}
    for name, score, lower_bound in sorted(
        ranked.groupBy("name", quintile + 1).agg(F.min("merit")).collect()
    ):
        scores[name] = F.when(metrics[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return scores


def customer_value_scores(
    spark: SparkSession, source: Source, *, as_of: date = SEASON_END
) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and spend (RFM). Ties get the same score."""
    customers = materialize(purchase_summaries(open_tables(spark, source), as_of))
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": F.col("spend"),
    }
    return customers.withColumns(_compute_quintile_scores(customers, metrics))


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of first purchase."""
    months_since = F.months_between("month", "cohort_month").cast("int")
    # Every cohort member is active in the first month, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        open_tables(spark, source)["shop_order"]
        .where(has_revenue_status())
        .groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(sum_money("total_amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"), sum_money("spend").alias("revenue")
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "revenue",
        )
        .withColumn("retention_pct", percent_of("active_customers", "cohort_size"))
    )


def _normalize_contact_keys(customers: DataFrame) -> DataFrame:
    """Normalize each account's email and phone into match keys, dropping blanks and all-zero phone numbers."""
    email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    phone = F.when(
        F.col("phone").rlike("[1-9]"), F.regexp_replace("phone", "[^0-9]", "")
    )
    normalized = customers.select(
        "customer_id", email.alias("email"), phone.alias("phone")
    )
    return normalized.unpivot(
        "customer_id", ["email", "phone"], "kind", "contact"
    ).where(F.col("contact") != "")


def linked_customer_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts linked transitively by a shared email or phone, so that each person is counted once.

    Accounts that share a contact each get one edge to the lowest id among them, rather than pairwise edges.
    """
    customers = open_tables(spark, source)["shop_customer"]
    contacts = _normalize_contact_keys(customers)
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("first_id"), F.count("*").alias("accounts"))
        .where(F.col("accounts") > 1)
    )
    edges = contacts.join(materialize(shared_contacts), ["kind", "contact"]).select(
        "customer_id", "first_id"
    )
    return connected_components(customers.select("customer_id"), edges).toDF(
        "customer_id", "group_id", "group_size"
    )
