"""Trip count aggregations. Partial aggregation reduces a hot key to one shuffled row per task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.functions.keys import REPORT_SEPARATOR, format_report_line
from dockroutes.functions.times import day_of, month_of
from dockroutes.operators.filters import filter_not_null, filter_complete_routes
from dockroutes.schemas import END, ROUTE, START

ROLLED_UP = "*"


def count_trips(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``trip_count`` grouped by ``keys``. Duplicates count; keys with no trips get no row."""
    return trips.groupBy(*keys).agg(F.count("*").alias("trip_count"))


def rollup_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll ``trip_count`` up to coarser keys."""
    return counts.groupBy(*keys).agg(F.sum("trip_count").alias("trip_count"))


def select_station_ids(trips: DataFrame, station_col: str) -> DataFrame:
    """Select the non-null values of ``station_col`` as ``station_id``, keeping duplicates."""
    return filter_not_null(trips, station_col).select(
        F.col(station_col).alias("station_id")
    )


def count_stations(trips: DataFrame, station_col: str) -> DataFrame:
    """Return ``trip_count`` per ``station_id`` for either the start or the end station."""
    return count_trips(select_station_ids(trips, station_col), "station_id")


def count_routes(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Count trips per directed route and any additional ``keys``, including round trips."""
    return count_trips(filter_complete_routes(trips), *keys, *ROUTE)


def count_user_routes(trips: DataFrame) -> DataFrame:
    """Count trips per user and route, excluding guests (null ``user_id``)."""
    return count_routes(filter_not_null(trips, "user_id"), "user_id")


def count_daily_routes(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Count trips per ``trip_date``, route and any additional ``keys``."""
    trip_date = day_of(F.col("start_time")).alias("trip_date")
    return count_routes(filter_not_null(trips, "start_time"), *keys, trip_date)


def count_monthly_routes(trips: DataFrame) -> DataFrame:
    """Count trips per route and ``period_month``, the first day of the trip's start month."""
    period_month = month_of(F.col("start_time")).alias("period_month")
    return count_routes(filter_not_null(trips, "start_time"), period_month)


def with_report_line(
    counts: DataFrame, key: str, separator: str = REPORT_SEPARATOR
) -> DataFrame:
    """Add a ``report_line`` column with the key and count formatted for a text report."""
    return counts.withColumn(
        "report_line", format_report_line(F.col(key), F.col("trip_count"), separator)
    )


def destinations_by_station(trips: DataFrame) -> DataFrame:
    """Collect each start station's distinct ``destinations`` into a sorted array."""
    routes = filter_complete_routes(trips).select(*ROUTE).distinct()
    return routes.groupBy(START).agg(
        F.sort_array(F.collect_list(END)).alias("destinations")
    )


def rollup_trips_and_riders(trips: DataFrame) -> DataFrame:
    """Count trips and distinct users in a rollup over month, start station and end station.

    ``grain`` identifies the aggregation level, and rolled-up columns contain ``*``. Trips are
    pre-aggregated by month, route and user before the rollup expands them to the four levels.
    """
    month = month_of(F.col("start_time")).alias("month")
    user_counts = count_routes(
        filter_not_null(trips, "start_time"), month, "user_id"
    ).withColumn("month_text", F.substring_index(F.col("month").cast("string"), "-", 2))
    rollup_cols = ("month_text", *ROUTE)
    grain = (
        F.when(F.grouping(END) == 0, "route")
        .when(F.grouping(START) == 0, "station")
        .when(F.grouping("month_text") == 0, "month")
        .otherwise("all")
    )
    totals = user_counts.rollup(*rollup_cols).agg(
        grain.alias("grain"),
        F.sum("trip_count").alias("trip_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    filled_totals = totals.fillna(ROLLED_UP, list(rollup_cols))
    return filled_totals.select("grain", *rollup_cols, "trip_count", "user_count")
