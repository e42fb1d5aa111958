"""Board movement metrics: station and district flows, relocations and concurrent rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockroutes.functions.times import day_of, hour_start
from dockroutes.operators.counts import count_routes
from dockroutes.operators.filters import (
    filter_not_null,
    deduplicate_trips,
    filter_complete_routes,
)
from dockroutes.operators.ordered import OrderedGroups
from dockroutes.operators.riders import TRIP_ORDER
from dockroutes.operators.stations import with_distance, with_station_columns
from dockroutes.schemas import END, ROUTE, START

UNKNOWN_DISTRICT = "unknown"


def compute_direction_balance(trips: DataFrame) -> DataFrame:
    """Count trips in each direction per station pair and compute their imbalance from 0 to 1."""
    start, end = F.col(START), F.col(END)
    station_pairs = (
        filter_complete_routes(trips)
        .filter(start != end)
        .groupBy(
            F.least(start, end).alias("station_a"),
            F.greatest(start, end).alias("station_b"),
        )
        .agg(
            F.count_if(start < end).alias("trips_ab"),
            F.count_if(start > end).alias("trips_ba"),
        )
    )
    trips_ab = F.col("trips_ab")
    trips_ba = F.col("trips_ba")
    return station_pairs.withColumn(
        "imbalance", F.abs(trips_ab - trips_ba) / (trips_ab + trips_ba)
    )


def compute_district_flows(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate trip counts and straight-line kilometres by start and end district.

    ``located_count`` counts trips with coordinates for both stations; only those add to the distance.
    """
    district_cols = ["start_district", "end_district"]
    routes_with_distance = with_distance(count_routes(trips), stations)
    routes = with_station_columns(routes_with_distance, stations, "district")
    km, count = F.col("km"), F.col("trip_count")
    return (
        routes.fillna(UNKNOWN_DISTRICT, district_cols)
        .groupBy(*district_cols)
        .agg(
            F.sum(count).alias("trip_count"),
            F.sum(F.when(km.isNotNull(), count).otherwise(0)).alias("located_count"),
            F.sum(F.zeroifnull(km) * count).alias("total_km"),
        )
    )


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Count hourly departures and arrivals per station, with cumulative net inflow as ``balance``.

    A trip's start and end are counted independently. The window runs over one row per station and
    hour.
    """

    def build_movement(endpoint: str) -> Column:
        return F.struct(
            F.col(f"{endpoint}_station_id").alias("station_id"),
            hour_start(F.col(f"{endpoint}_time")).alias("hour_start"),
            F.lit(endpoint == "end").alias("arrives"),
        )

    movements = deduplicate_trips(trips, *ROUTE, "start_time", "end_time").select(
        F.inline(F.array(build_movement("start"), build_movement("end")))
    )
    hourly_counts = (
        filter_not_null(movements, "station_id", "hour_start")
        .groupBy("station_id", "hour_start")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
    )
    station_window = Window.partitionBy("station_id").orderBy("hour_start")
    return hourly_counts.withColumn(
        "balance", F.sum(F.col("arrivals") - F.col("departures")).over(station_window)
    )


def find_relocations(trips: DataFrame) -> DataFrame:
    """Count relocations per station pair: trips that start away from the board's last end station."""
    rides = filter_not_null(trips, "board_id", "start_time").select(
        "board_id", *TRIP_ORDER, *ROUTE
    )
    previous_end = F.col(f"before.{END}")
    current_start = F.col(START)
    return (
        OrderedGroups.of(rides, ["board_id"], TRIP_ORDER, drop_copies=True)
        .with_previous("before", END)
        .rows()
        .filter(previous_end != current_start)
        .groupBy(
            previous_end.alias("from_station_id"), current_start.alias("to_station_id")
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("board_id").alias("board_count"),
        )
    )


def compute_daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent rides and the earliest start time reaching it.

    Starts and ends are netted per timestamp. The running total gives the number of active rides,
    including those that started on earlier days.
    """
    rides = deduplicate_trips(
        trips.filter(F.col("end_time") > F.col("start_time")), "start_time", "end_time"
    )
    endpoints = F.posexplode(F.array("start_time", "end_time")).alias(
        "is_end", "instant"
    )
    counts_by_timestamp = (
        rides.select(endpoints)
        .groupBy("instant")
        .agg(
            F.sum(1 - F.col("is_end")).alias("started"), F.sum("is_end").alias("ended")
        )
    )
    grouped_by_day = (
        OrderedGroups.of(counts_by_timestamp, [], ["instant"])
        .with_running_total("under_way", F.col("started") - F.col("ended"))
        .rows()
        .filter(F.col("started") > 0)
        .groupBy(day_of(F.col("instant")).alias("trip_date"))
    )
    return grouped_by_day.agg(
        F.sum("started").alias("started_count"),
        F.max("under_way").alias("peak_count"),
        F.min_by("instant", F.struct(-F.col("under_way"), "instant")).alias(
            "peak_time"
        ),
    )
