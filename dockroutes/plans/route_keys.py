"""Jobs for consumers that identify a route by a single key instead of two station ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dockroutes.functions.keys import (
    contains_separator,
    split_route_key,
    route_key,
    time_key,
)
from dockroutes.operators.counts import count_routes
from dockroutes.results import JobResult, finish_job
from dockroutes.schemas import END, ROUTE, START
from dockroutes.sources.tables import read_table
from dockroutes.storage import files


def with_time_key(trips: DataFrame) -> DataFrame:
    """Add ``time_key``, the start time in the compact format used by request files."""
    return trips.withColumn("time_key", time_key(F.col("start_time")))


def with_route_key(routes: DataFrame) -> DataFrame:
    """Add ``route_key``; null if either station id is null or contains the separator."""
    return routes.withColumn("route_key", route_key(F.col(START), F.col(END)))


def with_station_ids_from_key(routes: DataFrame) -> DataFrame:
    """Parse the start and end station ids from ``route_key``."""
    return routes.withColumns(dict(zip(ROUTE, split_route_key(F.col("route_key")))))


def generate_trip_keys(spark: SparkSession, trips: str, output: str) -> JobResult:
    """Add a time key and a route key to every trip.

    Trips whose station ids contain the separator get a null route key and are written to
    ``<output>/unkeyed`` so that those stations can be assigned new ids.
    """
    files.require_output(output)
    trips_df = read_table(spark, trips, "trips")
    observation = Observation()
    unkeyed = trips_df.filter(contains_separator(F.col(START), F.col(END))).select(
        "trip_id", *ROUTE
    )
    observed = unkeyed.hint("rebalance").observe(
        observation, F.count("*").alias("unkeyed_trips")
    )
    files.write_table(observed, f"{output}/unkeyed")
    return finish_job(
        "trip keys", with_route_key(with_time_key(trips_df)), **observation.get
    )


def save_keyed_route_counts(spark: SparkSession, trips: str, output: str) -> JobResult:
    """Write ``route_key`` and ``trip_count`` to ``<output>/counts``, excluding null route keys."""
    files.require_output(output)
    counts = with_route_key(count_routes(read_table(spark, trips, "trips")))
    observation = Observation()
    has_key = F.col("route_key").isNotNull()
    excluded_count = F.zeroifnull(F.sum(F.when(~has_key, F.col("trip_count")))).alias(
        "set_aside_trips"
    )
    keyed_counts = (
        counts.observe(observation, excluded_count)
        .filter(has_key)
        .select("route_key", "trip_count")
    )
    return finish_job(
        "route key counts",
        files.save_table(keyed_counts, f"{output}/counts"),
        **observation.get,
    )
