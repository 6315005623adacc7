"""Deterministic k-means clustering on standardised features."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

_POINTS_PER_TASK = 500_000


def with_cluster(
    points: DataFrame, feature_columns: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Add ``cluster``, one of at most ``k`` labels, and ``standardised``, the array of scaled features.

    Features must be finite. ``points`` is evaluated several times, so materialize it if it is expensive.
    K-means samples its initial centroids per partition, so the points are first repartitioned and sorted
    by feature values to make the result deterministic.
    """
    moments = array(*[array(avg(name), stddev_pop(name)) for name in feature_columns])
    num_points, feature_stats = points.agg(count("*"), moments).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(feature_columns, feature_stats)
    ]
    standardised = points.withColumn("standardised", array(*z_scores))
    if not num_points:
        return standardised.withColumn("cluster", lit(0))

    vectors = standardised.withColumn("features", array_to_vector("standardised"))
    sorted_vectors = vectors.repartition(
        math.ceil(num_points / _POINTS_PER_TASK), *feature_columns
    ).sortWithinPartitions(*feature_columns)
    model = KMeans(
        k=k, seed=seed, initSteps=5, maxIter=200, predictionCol="cluster"
    ).fit(sorted_vectors)
    return model.transform(vectors).drop("features")
