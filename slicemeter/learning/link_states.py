"""Identify typical link operating states by k-means clustering of window means."""

from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    lit,
    log,
    posexplode,
)

from slicemeter.functions.grid import WindowGrid
from slicemeter.operators.windows import window_means
from slicemeter.schemas import SERIES

LINK_EVENT = "LINK_QUALITY"

# Features are log-transformed window means, so distances reflect ratios regardless of units.
FEATURE_METRICS = {
    "log_down": "down_mbps",
    "log_up": "up_mbps",
    "log_delay": "delay_ms",
}

_SEED = 17
_MAX_ITERATIONS = 40
_CONVERGENCE_TOLERANCE = 5e-3


def build_link_features(records: DataFrame, grid: WindowGrid) -> DataFrame:
    """Build one feature row per link window in which all three means are positive."""
    metrics = list(FEATURE_METRICS.values())
    return (
        window_means(records.filter(col("event") == LINK_EVENT), grid, metrics)
        .filter(reduce(and_, (col(metric) > 0 for metric in metrics)))
        .select(
            *SERIES,
            "window_end",
            *(log(metric).alias(name) for name, metric in FEATURE_METRICS.items()),
        )
    )


def fit_centroids(features: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit k-means and return ``num_clusters`` centroids, or one per distinct point if fewer."""
    feature_array = array(*FEATURE_METRICS)
    bounds = (array(*map(agg_fn, FEATURE_METRICS)) for agg_fn in (F.min, F.max))
    min_values, max_values = features.agg(*bounds).first()
    if min_values == max_values:
        return [] if None in min_values else [min_values]
    kmeans = KMeans(
        k=num_clusters, seed=_SEED, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
    )
    model = kmeans.fit(
        features.select(array_to_vector(feature_array).alias("features"))
    )
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def centroids_to_dataframe(
    spark: SparkSession, centroids: list[list[float]]
) -> DataFrame:
    """Return one row per centroid, with its ``cluster_id`` and coordinates."""
    exploded = posexplode(lit(centroids).cast("array<array<double>>")).alias(
        "cluster_id", "centre"
    )
    coordinates = (
        col("centre")[axis].alias(name) for axis, name in enumerate(FEATURE_METRICS)
    )
    return (
        spark.range(0, 1, numPartitions=1)
        .select(exploded)
        .select("cluster_id", *coordinates)
    )


def assign_states(features: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the index of each row's nearest centroid as ``cluster_id``."""

    def squared_distance(centroid: list[float]) -> Column:
        diffs = (
            col(name) - value
            for name, value in zip(FEATURE_METRICS, centroid, strict=True)
        )
        return sum(diff * diff for diff in diffs)

    distances = array(*map(squared_distance, centroids)).cast("array<double>")
    nearest_index = array_position(distances, array_min(distances)) - 1
    return features.withColumn("cluster_id", nearest_index.cast("int"))
