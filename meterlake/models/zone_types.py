"""Cluster zones into types, such as commuter or nightlife, by their hourly pickup distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from meterlake.sources.scratch import checkpoint_eagerly

_HOURS_PER_DAY = 24
_MAX_KMEANS_ATTEMPTS = 20


def build_hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Compute the ``profile`` (share of pickups per hour) of zones with at least ``min_trips``."""
    hourly_counts = transform(
        sequence(lit(0), lit(_HOURS_PER_DAY - 1)),
        lambda hour: coalesce(try_element_at("by_hour", hour), lit(0)),
    )
    return (
        trips.dropna(subset="pulocationid")
        .groupBy("pulocationid", "pickup_hour")
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("total_trips"),
            map_from_entries(collect_list(struct("pickup_hour", "count"))).alias(
                "by_hour"
            ),
        )
        .filter(col("total_trips") >= min_trips)
        .withColumn("counts", hourly_counts)
        .select(
            "pulocationid",
            "total_trips",
            (array_position("counts", array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("counts", lambda count: count / col("total_trips")).alias(
                "profile"
            ),
        )
    )


def cluster_zones(trips: DataFrame, clusters: int = 4) -> DataFrame:
    """Cluster the output of ``build_hourly_profiles`` with k-means, run to convergence.

    Clusters are numbered in order of their smallest zone id. ``centre_distance`` is the Euclidean
    distance to the centroid, which measures how atypical a zone is of its cluster.
    """
    zones = _assign_clusters(checkpoint_eagerly(build_hourly_profiles(trips)), clusters)
    centroid = array(*(avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY)))
    centroids = checkpoint_eagerly(
        zones.groupBy("label").agg(
            F.min("pulocationid").alias("first"), centroid.alias("centre")
        )
    )
    min_zone_ids = centroids.agg(sort_array(collect_list("first"))).scalar()
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    return zones.join(centroids, "label").select(
        "pulocationid",
        "total_trips",
        "peak_hour",
        (array_position(min_zone_ids, col("first")) - 1)
        .cast("int")
        .alias("cluster_id"),
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "centre_distance"
        ),
    )


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add a cluster ``label``, retrying with a new seed if k-means leaves a cluster empty."""
    num_clusters = min(clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("label", lit(0))
    features = profiles.withColumn("features", array_to_vector(col("profile")))
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters, seed=seed, tol=1e-9, maxIter=1000, predictionCol="label"
        )
        model = kmeans.fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features)
    raise RuntimeError(
        f"K-means found no {num_clusters} non-empty clusters in {_MAX_KMEANS_ATTEMPTS} attempts"
    )
