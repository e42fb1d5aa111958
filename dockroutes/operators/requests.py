"""Batch-process tables of report requests and reporting periods in a single run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockroutes.operators.filters import filter_not_null, filter_complete_routes
from dockroutes.operators.ranges import BOUNDS, count_in_ranges
from dockroutes.operators.ranking import DEFAULT_TOP_N, top_n_per_group
from dockroutes.operators.stations import with_station_names
from dockroutes.schemas import END, ROUTE, START, START_MONTH
from dockroutes.storage.scratch import materialize

# Maps each station job to (station column to match on, station column to report).
STATION_JOBS = {"start": (START, END), "end": (END, START)}


def filter_user_requests(requests: DataFrame) -> DataFrame:
    """Keep user report requests with a ``user_id``. For other jobs it only identifies the requester."""
    return filter_not_null(requests.filter(F.col("job_name") == "user"), "user_id")


def answer_station_requests(
    trips: DataFrame, requests: DataFrame, jobs: Sequence[str] = tuple(STATION_JOBS)
) -> DataFrame:
    """Count trips per request and opposite station for all requests of the given station jobs."""
    job_structs = [
        F.struct(
            F.lit(job).alias("job_name"),
            F.col(STATION_JOBS[job][0]).alias("station_id"),
            F.col(STATION_JOBS[job][1]).alias("far_station_id"),
        )
        for job in jobs
    ]
    time_cols = [
        column for column in ("start_time", START_MONTH) if column in trips.columns
    ]
    station_trips = filter_complete_routes(trips, "start_time").select(
        *time_cols, F.inline(F.array(*job_structs))
    )
    join_keys = ["job_name", "station_id"]
    request_ranges = requests.filter(F.col("job_name").isin(*jobs)).select(
        "request_id", *join_keys, *BOUNDS
    )
    range_counts = count_in_ranges(
        station_trips, request_ranges, join_keys, ["far_station_id"]
    )
    return range_counts.select("request_id", "job_name", "far_station_id", "trip_count")


def answer_user_requests(
    trips: DataFrame, requests: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count trips per route for each user request and add station names."""
    request_ranges = filter_user_requests(requests).select(
        "request_id", "user_id", *BOUNDS
    )
    range_counts = count_in_ranges(
        filter_complete_routes(trips, "user_id"), request_ranges, ["user_id"], ROUTE
    )
    counts = range_counts.select("request_id", "user_id", *ROUTE, "trip_count")
    return with_station_names(counts, stations)


def get_top_routes_per_period(
    trips: DataFrame, periods: DataFrame, length: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top routes and total trip count for each ``period_id``. Periods may overlap."""
    counts = count_in_ranges(
        filter_complete_routes(trips), periods.select("period_id", *BOUNDS), [], ROUTE
    )
    counts = materialize(counts.drop(*BOUNDS))
    totals = counts.groupBy("period_id").agg(F.sum("trip_count").alias("period_trips"))
    top_routes = top_n_per_group(counts, ["period_id"], length).join(
        totals, "period_id"
    )
    return top_routes.select(
        "period_id", "route_rank", *ROUTE, "trip_count", "period_trips"
    )
