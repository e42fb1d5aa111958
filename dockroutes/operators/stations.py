"""Derive station names from trips and join station attributes to route counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockroutes.functions.geo import great_circle_km
from dockroutes.functions.times import day_of
from dockroutes.operators.filters import filter_not_null

SIDES = ("start", "end")


def extract_station_names(trips: DataFrame) -> DataFrame:
    """Return ``station_id``, ``station_name`` and ``start_time`` for each named trip endpoint."""
    endpoints = [
        F.struct(
            F.col(f"{side}_station_id").alias("station_id"),
            F.col(f"{side}_station_name").alias("station_name"),
        )
        for side in SIDES
    ]
    station_names = trips.select(F.inline(F.array(*endpoints)), "start_time")
    return filter_not_null(station_names, "station_id", "station_name")


def get_current_station_names(trips: DataFrame) -> DataFrame:
    """Return each station's latest name, when it was last used, and the distinct name count.

    Null start times sort earliest, and ties are broken by the lexicographically greatest name.
    """
    names = (
        extract_station_names(trips)
        .groupBy("station_id", "station_name")
        .agg(F.max("start_time").alias("named_at"))
    )
    stations = names.groupBy("station_id").agg(
        F.max(F.struct("named_at", "station_name")).alias("latest"),
        F.count("*").alias("name_count"),
    )
    return stations.select(
        "station_id", "latest.station_name", "latest.named_at", "name_count"
    )


def build_station_name_history(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station names with ``[valid_from, valid_to)`` date ranges.

    Using each day's most frequent name filters out occasional misspellings. The window functions
    process one row per station and day, regardless of trip volume.
    """
    daily_names = (
        extract_station_names(filter_not_null(trips, "start_time"))
        .groupBy(
            "station_id",
            day_of(F.col("start_time")).alias("valid_from"),
            "station_name",
        )
        .count()
        .groupBy("station_id", "valid_from")
        .agg(
            F.max(F.struct("count", "station_name"))["station_name"].alias(
                "station_name"
            )
        )
    )
    window = Window.partitionBy("station_id").orderBy("valid_from")
    changes = daily_names.withColumn(
        "name_before", F.lag("station_name").over(window)
    ).filter(~F.col("station_name").eqNullSafe(F.col("name_before")))
    return changes.select(
        "station_id",
        F.row_number().over(window).cast("long").alias("version_no"),
        "station_name",
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
    )


def with_station_columns(
    routes: DataFrame, stations: DataFrame, *columns: str
) -> DataFrame:
    """Left join stations to both route endpoints, adding ``start_<column>`` and ``end_<column>``.

    ``stations`` must have one row per ``station_id``; unmatched endpoints get nulls.
    Apply this after aggregation. Spark broadcasts the station table if it is small enough.
    """
    original_cols = routes.columns
    for side in SIDES:
        lookup_cols = [
            F.col(name).alias(f"{side}_{name}") for name in ("station_id", *columns)
        ]
        routes = routes.join(
            stations.select(*lookup_cols), f"{side}_station_id", "left"
        )
    return routes.select(
        *original_cols, *(f"{side}_{name}" for side in SIDES for name in columns)
    )


def with_station_names(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``start_station_name`` and ``end_station_name``."""
    return with_station_columns(routes, stations, "station_name")


def with_distance(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``km``, each route's great-circle distance; null if an endpoint has no coordinates."""
    routes_with_coords = with_station_columns(routes, stations, "latitude", "longitude")
    coords = [
        F.col(f"{side}_{axis}") for side in SIDES for axis in ("latitude", "longitude")
    ]
    return routes_with_coords.select(
        *routes.columns, great_circle_km(*coords).alias("km")
    )


def merge_station_register(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert station names into the register, adding ``old_name`` and ``change_kind``.

    Each station is marked ``inserted``, ``renamed`` or ``unchanged``; none is deleted.
    """
    existing = register.withColumnRenamed("station_name", "old_name").withColumn(
        "listed", F.lit(True)
    )
    merged = existing.join(
        updates.select("station_id", "station_name"), "station_id", "full"
    )
    change_kind = (
        F.when(F.col("listed").isNull(), "inserted")
        .when(F.col("station_name").eqNullSafe(F.col("old_name")), "unchanged")
        .otherwise("renamed")
    )
    return merged.withColumn(
        "station_name", F.coalesce("station_name", "old_name")
    ).select(*register.columns, "old_name", change_kind.alias("change_kind"))
