"""Customer segmentation using k-means on recency, frequency and spend (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.analytics.customers import purchase_summaries
from orderloom.model.business import SEASON_END
from orderloom.session import run_concurrently
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import Source, open_tables

# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 50
# Training stops once no centroid moves further than this, in standard deviations.
TOLERANCE = 0.01


def _build_scaled_features(customers: DataFrame) -> DataFrame:
    with_logs = customers.withColumns(
        {"log_orders": F.log("order_count"), "log_spend": F.log("spend")}
    )
    assembled = VectorAssembler(
        inputCols=["recency_days", "log_orders", "log_spend"], outputCol="point"
    ).transform(with_logs)
    return (
        StandardScaler(withMean=True, inputCol="point", outputCol="features")
        .fit(assembled)
        .transform(assembled)
    )


def segment_customers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = SEASON_END,
    segments: int = 5,
    seed: int = 42
) -> DataFrame:
    """Cluster customers with positive spend. Segments are numbered from 0 in ascending order of spend.

    The result has fewer than ``segments`` clusters only if there are fewer distinct feature vectors.
    """
    customers = materialize(
        purchase_summaries(open_tables(spark, source), as_of).where(F.col("spend") > 0)
    )
    segments = min(segments, customers.drop("customer_id").distinct().count())
    if segments < 2:
        return customers.withColumn("segment", F.lit(0))
    features = _build_scaled_features(customers)

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        # One initialization step per cluster finds enough distinct centroids even with very few points.
        kmeans = KMeans(
            k=segments,
            initSteps=segments,
            seed=seed + seed_offset,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        return kmeans.fit(features)

    model = min(
        run_concurrently(spark, fit_kmeans, range(NUM_INITIALIZATIONS)),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features).select(
        *customers.columns, segment.cast("int").alias("segment")
    )
