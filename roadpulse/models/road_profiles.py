"""Cluster roads by daily traffic pattern, using k-means over hourly profiles.

MLlib's k-means initialization depends on how the rows are partitioned, and it may produce empty
clusters. This implementation initializes from each road's peak hour and reseeds empty clusters,
so the same input always gives the same four clusters.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    from_json,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from roadpulse.functions.times import utc_hour
from roadpulse.operators.readings import filter_timed_readings
from roadpulse.session import materialize

# Initial clusters: roads that peak at night, in the morning, at midday or in the evening.
_PEAK_PERIODS = (
    (*range(21, 24), *range(5)),
    range(5, 11),
    range(11, 15),
    range(15, 21),
)
_HOURS = range(24)
# Fitting converges when no centroid shifts by more than this. No road is then closer to another
# centroid than to its own by more than twice this tolerance.
_CONVERGENCE_TOLERANCE = 1e-4
# Distances below this are treated as floating-point error.
_DISTANCE_EPSILON = 1e-12


class ProfileClusters(NamedTuple):
    """``roads`` holds each road's cluster assignment and its ``distance`` to the centroid.

    ``profiles`` holds the centroids: each cluster's ``share`` of daily traffic by hour.
    """

    roads: DataFrame
    profiles: DataFrame


def build_road_profiles(readings: DataFrame) -> DataFrame:
    """Build each road's ``profile``: mean vehicle count by hour of day, normalized to sum to 1."""
    road_hours = (
        filter_timed_readings(
            readings.filter("road_id IS NOT NULL AND vehicle_count >= 0")
        )
        .groupBy("road_id", utc_hour("event_ts").alias("hour"))
        .agg(count("*").alias("n"), avg("vehicle_count").alias("mean"))
    )
    hourly_means = [F.sum(when(col("hour") == hour, col("mean"))) for hour in _HOURS]
    roads = road_hours.groupBy("road_id").agg(
        F.sum("n").alias("n_readings"),
        array(*map(zeroifnull, hourly_means)).alias("means"),
    )
    with_total = roads.withColumn(
        "total", aggregate("means", lit(0.0), lambda acc, x: acc + x)
    )
    profile = transform("means", lambda mean: mean / col("total"))
    return with_total.filter("total > 0").select(
        "road_id", "n_readings", profile.alias("profile")
    )


def cluster_roads(readings: DataFrame) -> ProfileClusters:
    """Group the output of ``build_road_profiles`` into four clusters.

    There are fewer clusters if there are fewer than four distinct profiles. Clusters are numbered
    from 0 in order of their lowest ``road_id``.
    """
    roads = materialize(build_road_profiles(readings))
    period_by_hour = {
        hour: period for period, hours in enumerate(_PEAK_PERIODS) for hour in hours
    }
    peak_hour = array_position("profile", array_max("profile")) - 1
    cluster = lit([period_by_hour[hour] for hour in _HOURS])[peak_hour]

    centroids = _compute_centroids(roads, cluster)
    prev_centroids: list[list[float]] = []
    while centroids:
        seeds = (
            _find_farthest_profile(roads, list(centroids.values()))
            if len(centroids) < len(_PEAK_PERIODS)
            else []
        )
        if (
            prev_centroids
            and not seeds
            and _max_centroid_shift(prev_centroids, centroids) <= _CONVERGENCE_TOLERANCE
        ):
            break
        prev_centroids = [*centroids.values(), *seeds]
        cluster = _nearest_centroid(prev_centroids)["index"]
        centroids = _compute_centroids(roads, cluster)

    ordered_centroids = _centroids_literal(list(centroids.values()))
    cluster_no = (
        array_position(lit(list(centroids)).cast("array<int>"), cluster).cast("int") - 1
    )
    assignments = roads.withColumn("cluster_no", cluster_no)
    assigned_centroid = ordered_centroids[col("cluster_no")]
    cluster_sizes = assignments.groupBy("cluster_no").agg(count("*").alias("n_roads"))
    return ProfileClusters(
        assignments.withColumn("distance", _euclidean_distance(assigned_centroid)).drop(
            "profile"
        ),
        cluster_sizes.select(
            "*", posexplode(assigned_centroid).alias("hour_of_day", "share")
        ),
    )


def _compute_centroids(roads: DataFrame, cluster: Column) -> dict[int, list[float]]:
    """Return the centroid of each non-empty cluster, ordered by its lowest ``road_id``."""
    clusters = roads.groupBy(cluster.alias("cluster")).agg(
        F.min("road_id").alias("lowest"),
        array(*[avg(col("profile")[hour]) for hour in _HOURS]).alias("mean"),
    )
    return {
        row.cluster: row.mean
        for row in sorted(clusters.collect(), key=lambda row: row.lowest)
    }


def _find_farthest_profile(
    roads: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    """Return a list of the one profile farthest from any centroid, or ``[]`` if all match one."""
    distances = roads.withColumn("gap", _nearest_centroid(centroids)["distance"])
    candidates = distances.filter(col("gap") > _DISTANCE_EPSILON).orderBy(
        desc("gap"), "road_id"
    )
    return [row.profile for row in candidates.take(1)]


def _max_centroid_shift(
    previous: list[list[float]], current: dict[int, list[float]]
) -> float:
    return max(
        math.dist(previous[cluster], centroid) for cluster, centroid in current.items()
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def build_candidate(centroid: Column, index: Column) -> Column:
        return struct(
            _euclidean_distance(centroid).alias("distance"), index.alias("index")
        )

    return array_min(transform(_centroids_literal(centroids), build_candidate))


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _centroids_literal(centroids: list[list[float]]) -> Column:
    return from_json(lit(repr(centroids)), "array<array<double>>")
