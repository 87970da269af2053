"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from shopstrata.analytics.buyers import buyer_profiles

_RFM_COLUMNS = ("recency_days", "orders", "spend")


def segment_buyers(events: DataFrame, segments: int = 5, seed: int = 1) -> DataFrame:
    """Return buyer profiles with a zero-based ``segment`` assigned by k-means.

    The RFM features are heavily skewed, so each is transformed with ``ln(1 + x)`` and standardized.
    """
    buyers = buyer_profiles(events)
    log_features = [log1p(greatest(col(name), lit(0))) for name in _RFM_COLUMNS]
    statistics = buyers.agg(
        *[
            struct(avg(feature), stddev_pop(feature), F.min(feature) < F.max(feature))
            for feature in log_features
        ]
    ).first()
    standardized = [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(log_features, statistics)
        if has_variance
    ]
    if not standardized:
        return buyers.withColumn("segment", lit(0))

    features_df = buyers.withColumn("features", array_to_vector(array(*standardized)))
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
