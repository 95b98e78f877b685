"""Predict the probability that an order will be cancelled or returned.

The model is a logistic regression on the order's size, its products' ratings, and the historical loss rates of its
customer, products, categories and sellers.
"""

from datetime import date
from math import log
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import InputNotReadyError
from orderloom.model.business import HOLDOUT_START, LOST_STATUSES
from orderloom.operators.frames import collect_scalar
from orderloom.operators.partitions import filter_by_date_range
from orderloom.operators.sales_lines import get_sales_lines
from orderloom.session import run_concurrently
from orderloom.sources.scratch import staged
from orderloom.sources.tables import (
    Folder,
    Source,
    Tables,
    Target,
    open_tables,
    open_target,
)
from orderloom.sources.warehouse import Draft, Warehouse

MODEL_METADATA_KEY = "order loss model"
LINE_KEYS = ("product_id", "category_id", "seller_id")
# Each key's loss rate is smoothed toward the overall rate, with a prior worth this many orders or lines.
PRIOR_WEIGHTS = {"customer_id": 6, "product_id": 40, "category_id": 40, "seller_id": 40}
NUM_FOLDS = 5
REGULARISATION = 0.001


def _is_lost() -> Column:
    return F.col("status").isin(*LOST_STATUSES)


def _assign_fold() -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(NUM_FOLDS))


def _risk_table_name(key: str) -> str:
    return f"order_loss_risk_by_{key}"


def _compute_risk_encodings(
    history: DataFrame, key: str, overall_rate: float
) -> DataFrame:
    """Target-encode ``key`` as the log odds of a loss relative to the overall log odds.

    Each array holds one out-of-fold encoding per fold, followed by one computed on all folds.
    To avoid target leakage, a training order uses the encoding that excludes its own fold.
    """
    prior_weight, encodings = PRIOR_WEIGHTS[key], []
    for fold in range(NUM_FOLDS + 1):
        positives = (
            F.count_if((F.col("fold") != fold) & F.col("lost"))
            + prior_weight * overall_rate
        )
        negatives = F.count_if(
            (F.col("fold") != fold) & ~F.col("lost")
        ) + prior_weight * (1 - overall_rate)
        encodings.append(
            F.log(positives / negatives) - log(overall_rate / (1 - overall_rate))
        )
    outcomes = history.select(
        key, _assign_fold().alias("fold"), _is_lost().alias("lost")
    )
    return outcomes.groupBy(key).agg(F.array(*encodings).alias(f"{key}_risks"))


def _build_features(
    tables: Tables,
    risk_tables: Tables,
    start: date | None,
    end: date | None,
    entry: Column,
) -> DataFrame:
    """Return ``order_id``, ``is_lost`` and a ``features`` array for orders in a date range. Null features become 0."""
    lines = get_sales_lines(tables, start, end).join(
        tables["product"].select("product_id", "rating"), "product_id"
    )
    for key in LINE_KEYS:
        lines = lines.join(risk_tables[_risk_table_name(key)], key, "left")
    basket_features = {
        "size": F.log1p(F.count("*")),
        "mean_shortfall": F.avg(5 - F.col("rating").cast("double")),
        "worst_shortfall": F.max(5 - F.col("rating")),
        **{
            f"{key}_risk": F.avg(F.zeroifnull(F.col(f"{key}_risks")[entry]))
            for key in LINE_KEYS
        },
    }
    baskets = lines.groupBy("order_id").agg(
        *[expr.alias(name) for name, expr in basket_features.items()]
    )
    features = [
        *map(F.col, basket_features),
        F.col("size").isNull(),
        F.log1p(F.greatest("total_amount", F.lit(0))),
        F.col("total_amount") <= 0,
        F.col("customer_id_risks")[entry],
        F.log1p(F.greatest(F.date_diff("order_date", "join_date"), F.lit(0))),
    ]
    return (
        filter_by_date_range(tables["shop_order"], start, end)
        .join(baskets, "order_id", "left")
        .join(risk_tables[_risk_table_name("customer_id")], "customer_id", "left")
        .join(
            tables["shop_customer"].select("customer_id", "join_date"),
            "customer_id",
            "left",
        )
        .select(
            "order_id",
            _is_lost().alias("is_lost"),
            F.array(
                *[F.zeroifnull(feature.cast("double")) for feature in features]
            ).alias("features"),
        )
    )


def train_loss_model(txn: Draft, tables: Tables, as_of: date) -> None:
    """Train the model on the orders before ``as_of``, and save it with its risk encoding tables.

    If either class (lost or not lost) is absent, no model is trained and only the overall rate is saved.
    """
    orders = filter_by_date_range(tables["shop_order"], end=as_of)
    lost_count, order_count = collect_scalar(
        orders, F.array(F.count_if(_is_lost()), F.count("*"))
    )
    overall_rate = (lost_count + 1) / (order_count + 2)
    txn.notes[MODEL_METADATA_KEY] = {"overall_rate": overall_rate, "folder": None}
    if lost_count in (0, order_count):
        return

    with staged(
        txn.spark,
        get_sales_lines(tables, end=as_of).select("order_id", "status", *LINE_KEYS),
    ) as lines:
        history_by_key = {"customer_id": orders, **dict.fromkeys(LINE_KEYS, lines)}
        risk_tables = {
            _risk_table_name(key): _compute_risk_encodings(history, key, overall_rate)
            for key, history in history_by_key.items()
        }
        run_concurrently(
            txn.spark, lambda table: txn.replace(table, risk_tables[table]), risk_tables
        )
    with staged(
        txn.spark, _build_features(tables, txn, None, as_of, entry=_assign_fold())
    ) as features_df:
        training_df = features_df.select(
            F.col("is_lost").cast("double"), array_to_vector("features")
        )
        model = LogisticRegression(regParam=REGULARISATION, tol=1e-4).fit(
            training_df.toDF("label", "features")
        )
    model_folder = f"_models/order_loss_{uuid4().hex}"
    model.save(f"{txn.root}/{model_folder}")
    txn.notes[MODEL_METADATA_KEY]["folder"] = model_folder


def score_order_loss(
    spark: SparkSession,
    source: Source,
    target: Folder | Warehouse,
    *,
    start: date = HOLDOUT_START,
) -> DataFrame:
    """Score the orders from ``start`` onward with the model saved in ``target``, without retraining."""
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    metadata = warehouse.notes.get(MODEL_METADATA_KEY)
    if metadata is None:
        raise InputNotReadyError(f"{warehouse.root} holds no order loss model")
    if metadata["folder"] is None:
        orders = filter_by_date_range(tables["shop_order"], start).withColumn(
            "is_lost", _is_lost()
        )
        return orders.select(
            "order_id",
            "is_lost",
            F.lit(metadata["overall_rate"]).alias("loss_probability"),
        )

    model = LogisticRegressionModel.load(f"{warehouse.root}/{metadata['folder']}")
    orders = _build_features(tables, warehouse, start, None, entry=F.lit(NUM_FOLDS))
    predictions = model.transform(
        orders.withColumn("features", array_to_vector("features"))
    )
    return predictions.select(
        "order_id",
        "is_lost",
        vector_to_array("probability")[1].alias("loss_probability"),
    )


def predict_order_loss(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = HOLDOUT_START,
) -> DataFrame:
    """Train on the orders before ``as_of``, save the model, and score every order from that date onward.

    ``is_lost`` is the ground-truth label, for evaluation. A scored order's status is never used as model input.
    """
    tables = open_tables(spark, source)
    warehouse = open_target(spark, target)
    with warehouse.change() as txn:
        train_loss_model(txn, tables, as_of)
    return score_order_loss(spark, tables, warehouse, start=as_of)
