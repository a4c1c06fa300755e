"""Zones grouped by the shape of their demand through the day, with k-means."""

from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.runtime import checkpoint, run_concurrently

_HOURS = range(24)

# K-means draws its start per partition. A fixed layout makes it the same on every cluster.
_LAYOUT_PARTITIONS = 2
_INITS_PER_ATTEMPT = 4
_MAX_ATTEMPTS = 25


class ClusteringResult(NamedTuple):
    """The ``zones`` with their cluster, and the clusters' ``centres``."""

    zones: DataFrame
    centres: DataFrame


def build_hourly_profiles(
    fact: DataFrame, zones: DataFrame, min_trips: int = 24
) -> DataFrame:
    """For each listed zone with enough pickups, their 24 shares by hour as its ``profile``."""
    by_hour = F.col("by_hour")
    trips = F.col("trip_count")
    counts = fact.groupBy(F.col("pickup_location_id").alias("location_id")).agg(
        F.count("*").alias("trip_count"),
        F.array(*(F.count_if(F.col("pickup_hour") == hour) for hour in _HOURS)).alias(
            "by_hour"
        ),
    )
    return (
        counts.filter(trips >= min_trips)
        .join(zones.select("location_id"), "location_id")
        .select(
            "location_id",
            trips,
            (F.array_position(by_hour, F.array_max(by_hour)) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform(by_hour, lambda count: count / trips).alias("profile"),
        )
    )


def cluster_profiles(profiles: DataFrame, clusters: int = 4) -> ClusteringResult:
    """Form ``clusters`` non-empty clusters, or one per distinct profile if there are fewer.

    A cluster is named by its least zone, and its centre is the plain mean of its profiles.
    """
    profiles = profiles.repartition(
        _LAYOUT_PARTITIONS, "location_id"
    ).sortWithinPartitions("location_id")
    profiles = checkpoint(profiles.withColumn("features", array_to_vector("profile")))
    if profiles.select("profile").distinct().count() <= clusters:
        labelled = profiles.withColumn("prediction", F.col("profile"))
    else:
        labelled = _fit_best_kmeans(profiles, clusters).transform(profiles)

    centre = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    centres = checkpoint(
        labelled.groupBy("prediction").agg(
            F.min("location_id").alias("cluster_id"),
            F.count("*").alias("zone_count"),
            centre.alias("centre"),
        )
    )
    squares = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
    zones = labelled.join(centres, "prediction").select(
        "location_id",
        "trip_count",
        "peak_hour",
        "cluster_id",
        distance.alias("squared_distance"),
    )
    return ClusteringResult(zones, centres.drop("prediction"))


def _fit_best_kmeans(profiles: DataFrame, clusters: int) -> KMeansModel:
    """The tightest of several runs to convergence. Runs that leave a cluster empty don't count."""

    def fit(seed: int) -> KMeansModel | None:
        model = KMeans(k=clusters, seed=seed, maxIter=300, tol=1e-9).fit(profiles)
        return (
            model
            if sum(size > 0 for size in model.summary.clusterSizes) == clusters
            else None
        )

    for attempt in range(_MAX_ATTEMPTS):
        seeds = range(attempt * _INITS_PER_ATTEMPT, (attempt + 1) * _INITS_PER_ATTEMPT)
        runs = run_concurrently(
            profiles.sparkSession, (partial(fit, seed) for seed in seeds)
        )
        if models := [model for model in runs if model is not None]:
            return min(models, key=lambda model: round(model.summary.trainingCost, 10))
    raise RuntimeError(f"k-means found no {clusters} non-empty clusters")
