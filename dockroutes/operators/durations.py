"""Trip duration filters and statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockroutes.functions.times import seconds_between
from dockroutes.operators.counts import count_routes
from dockroutes.schemas import ROUTE


def ride_seconds() -> Column:
    """Return the trip duration in seconds, rounded down; negative if the end precedes the start."""
    return seconds_between(F.col("start_time"), F.col("end_time"))


def filter_by_min_duration(trips: DataFrame, shortest: int = 0) -> DataFrame:
    """Keep trips lasting at least ``shortest`` seconds and add their duration as ``seconds``."""
    return trips.withColumn("seconds", ride_seconds()).filter(
        F.col("seconds") >= shortest
    )


def compute_route_duration_stats(trips: DataFrame, shortest: int = 0) -> DataFrame:
    """Compute the exact minimum, mean, median and 90th-percentile duration per route.

    Percentiles are discrete (observed durations, not interpolated). They come from a histogram with
    one row per route and second, whose size does not grow with the number of trips on a busy route.
    """
    histogram = count_routes(filter_by_min_duration(trips, shortest), "seconds")
    route_window = Window.partitionBy(*ROUTE)
    seconds = F.col("seconds")
    count = F.col("trip_count")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum(count).over(route_window.orderBy(seconds)),
            "total": F.sum(count).over(route_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("total") * percent, seconds))

    return cumulative.groupBy(*ROUTE).agg(
        F.sum(count).alias("trip_count"),
        F.min(seconds).alias("min_seconds"),
        (F.sum(seconds.cast("double") * count) / F.sum(count)).alias("mean_seconds"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
    )
