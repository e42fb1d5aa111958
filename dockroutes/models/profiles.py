"""Cluster stations by hourly departure profile: residential, office, leisure and so on.

Uses k-means, initialized by grouping on peak hour rather than with random centroids. The result is
deterministic and never worse than that initial grouping. Shares are summed as fixed-point
integers, so the result is also independent of row order.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dockroutes.operators.counts import count_trips
from dockroutes.operators.filters import filter_not_null
from dockroutes.schemas import START
from dockroutes.storage.scratch import materialize

HOURS = 24
# Fixed-point representation of a share of 1.
FIXED_POINT_SCALE = 2**40

Centroid = Sequence[float]


def build_hourly_profiles(trips: DataFrame, min_departures: int) -> DataFrame:
    """Compute the departure count, peak hour and 24 hourly shares of each station.

    Shares are scaled by ``FIXED_POINT_SCALE``. Stations below ``min_departures`` are dropped.
    """
    hour, count = F.col("hour"), F.col("trip_count")
    departures = filter_not_null(trips, START, "start_time")
    hourly_counts = count_trips(departures, START, F.hour("start_time").alias("hour"))
    station_stats = hourly_counts.groupBy(F.col(START).alias("station_id")).agg(
        F.sum(count).alias("departures"),
        F.min_by(hour, F.struct(-count, hour)).cast("long").alias("peak_hour"),
        F.map_from_entries(F.collect_list(F.struct(hour, count))).alias("by_hour"),
    )

    def compute_share(hour_of_day: Column) -> Column:
        hour_count = F.zeroifnull(F.try_element_at("by_hour", hour_of_day))
        return F.floor(hour_count / F.col("departures") * FIXED_POINT_SCALE)

    shares = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), compute_share)
    eligible_stations = station_stats.filter(F.col("departures") >= min_departures)
    return eligible_stations.withColumn("profile", shares).drop("by_hour")


def _centroid_distances(centroids: Sequence[Centroid]) -> Column:
    """Return the Euclidean distance from ``profile`` to each centroid."""

    def distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) ** 2
        )
        return (
            F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
            / FIXED_POINT_SCALE
        )

    return F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"), distance_to
    )


def _assign_clusters(profiles: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    min_distance = F.array_min("distances")
    return profiles.withColumn("distances", _centroid_distances(centroids)).withColumns(
        {
            "cluster": F.array_position("distances", min_distance) - 1,
            "distance": min_distance,
        }
    )


def _summarize_clusters(assignments: DataFrame) -> list[Row]:
    """Collect each cluster's centroid, smallest station id and farthest member."""
    centroid = F.array(
        *(F.sum(F.col("profile")[hour]) / F.count("*") for hour in range(HOURS))
    )
    summaries = assignments.groupBy("cluster").agg(
        centroid.alias("centre"),
        F.min("station_id").alias("cluster_id"),
        F.max(F.struct("distance", "profile")).alias("farthest"),
    )
    return sorted(summaries.collect())


def _max_centroid_shift(
    previous: Sequence[Centroid], current: Sequence[Centroid]
) -> float:
    if len(previous) != len(current):
        return math.inf
    return max(map(math.dist, previous, current), default=0) / FIXED_POINT_SCALE


def cluster_stations(
    trips: DataFrame,
    n_clusters: int = 4,
    min_departures: int = 20,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return each station's cluster and its distance from the cluster's centroid.

    A cluster is identified by its smallest station id. Iteration stops when no centroid moves by
    more than ``tolerance``. Empty clusters are reseeded with the station farthest from its
    centroid, so there are fewer than ``n_clusters`` only if there are fewer distinct profiles.
    """
    profiles = materialize(build_hourly_profiles(trips, min_departures))
    initial_assignment = {
        "cluster": F.floor(F.col("peak_hour") * n_clusters / HOURS),
        "distance": F.lit(0.0),
    }
    centroids = [
        summary.centre
        for summary in _summarize_clusters(profiles.withColumns(initial_assignment))
    ]
    while True:
        assignments = _assign_clusters(profiles, centroids)
        summaries = _summarize_clusters(assignments)
        prev_centroids = centroids
        centroids = [summary.centre for summary in summaries]
        farthest = max((summary.farthest for summary in summaries), default=None)
        has_all_clusters = len(centroids) == n_clusters
        if (
            not has_all_clusters
            and farthest
            and farthest.distance > 0
            and farthest.profile not in centroids
        ):
            centroids.append(farthest.profile)
        # While a cluster is empty, exact convergence is needed to detect any differing profile.
        elif _max_centroid_shift(prev_centroids, centroids) <= (
            tolerance if has_all_clusters else 0
        ):
            break

    cluster_ids = F.lit([summary.cluster_id for summary in summaries]).cast(
        "array<string>"
    )
    cluster_idx = F.col("cluster").cast("int")
    return assignments.select(
        "station_id",
        "departures",
        "peak_hour",
        F.get(cluster_ids, cluster_idx).alias("cluster_id"),
        F.get(_centroid_distances(centroids), cluster_idx).alias("centre_distance"),
    )
