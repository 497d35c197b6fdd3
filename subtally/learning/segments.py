"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from subtally.functions.dates import instant, whole_days_between
from subtally.metrics.revenue import customer_revenue
from subtally.session import checkpoint, run_concurrently

_RFM_COLUMNS = ("recency_days", "total_payments", "lifetime_revenue")

# k-means converges to a local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def customer_segments(
    payments: DataFrame, as_of: datetime, num_segments: int = 5
) -> DataFrame:
    """Cluster paying customers with k-means on log-transformed, standardised RFM features.

    Segments are numbered from 0 in descending order of revenue, so the numbers keep their meaning
    across runs.
    """
    as_of_ts = instant(as_of)
    recency = whole_days_between("last_payment_at", as_of_ts).alias("recency_days")
    rfm = checkpoint(
        customer_revenue(payments.where(col("processed_at") <= as_of_ts)).select(
            "customer_id", recency, "total_payments", "lifetime_revenue"
        )
    )
    features = _standardised_features(rfm)
    if features is None:
        return rfm.withColumn("segment", lit(0))

    # Customers with the same plan and tenure share RFM values; cluster them as one weighted point.
    weighted_points = checkpoint(
        rfm.groupBy(*_RFM_COLUMNS).count().select(features, "count")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, weightCol="count", tol=5e-3, maxIter=100
        ).fit(weighted_points)

    models = run_concurrently(payments.sparkSession, fit_kmeans, _SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_revenues = [centroid[-1] for centroid in best_model.clusterCenters()]
    ranked_clusters = sorted(
        range(len(centroid_revenues)), key=lambda cluster: -centroid_revenues[cluster]
    )
    segment = (array_position(lit(ranked_clusters), col("prediction")) - 1).cast("int")
    clustered = best_model.transform(rfm.select("*", features))
    return clustered.select(*rfm.columns, segment.alias("segment"))


def _standardised_features(rfm: DataFrame) -> Column | None:
    """Build the standardised ``features`` vector, or return None if no feature has any variance."""
    log_features = [
        log1p(greatest(col(column).cast("double"), lit(0))) for column in _RFM_COLUMNS
    ]
    stats = rfm.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return None
    scaled = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    )
    return array_to_vector(array(*scaled)).alias("features")
