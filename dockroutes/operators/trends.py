"""Route and station usage trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockroutes.functions.times import day_of, is_weekend
from dockroutes.operators.counts import (
    count_daily_routes,
    count_monthly_routes,
    count_routes,
    count_trips,
)
from dockroutes.operators.filters import filter_not_null
from dockroutes.operators.ranking import DEFAULT_TOP_N, rank_routes, top_n_per_group
from dockroutes.schemas import ROUTE, START
from dockroutes.storage.scratch import materialize


def get_top_routes_by_hour(trips: DataFrame, length: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top routes for each hour of the day, separately for weekdays and weekends."""
    start_time = F.col("start_time")
    day_kind = (
        F.when(is_weekend(start_time), "weekend").otherwise("weekday").alias("day_kind")
    )
    start_hour = F.hour(start_time).cast("long").alias("start_hour")
    counts = count_routes(filter_not_null(trips, "start_time"), day_kind, start_hour)
    top_routes = top_n_per_group(counts, ["day_kind", "start_hour"], length)
    return top_routes.select(
        "day_kind", "start_hour", "route_rank", *ROUTE, "trip_count"
    )


def compute_monthly_rank_changes(
    trips: DataFrame, length: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each month's top routes with their rank and trip count in the previous month.

    The previous rank is reported even if it was outside the top ``length``.
    """
    ranked = rank_routes(materialize(count_monthly_routes(trips)), ["period_month"])
    previous_month = ranked.select(
        F.add_months("period_month", 1).alias("period_month"),
        *ROUTE,
        F.col("route_rank").alias("previous_rank"),
        F.col("trip_count").alias("previous_count"),
    )
    top_routes = ranked.filter(F.col("route_rank") <= length)
    return top_routes.join(previous_month, ["period_month", *ROUTE], "left").select(
        "period_month",
        "route_rank",
        *ROUTE,
        "trip_count",
        "previous_rank",
        F.zeroifnull("previous_count").alias("previous_count"),
        (F.col("previous_rank") - F.col("route_rank")).alias("rank_gain"),
    )


def compute_rolling_route_counts(trips: DataFrame) -> DataFrame:
    """Return each route's daily trip count with its rolling seven-day and running totals.

    The window functions process one row per route and day, regardless of trip volume.
    """
    window = Window.partitionBy(*ROUTE).orderBy("day_no")
    totals = {
        "week_count": F.sum("trip_count").over(
            window.rangeBetween(-6, Window.currentRow)
        ),
        "running_count": F.sum("trip_count").over(window),
    }
    daily_counts = count_daily_routes(trips).withColumn(
        "day_no", F.unix_date("trip_date")
    )
    return daily_counts.withColumns(totals).drop("day_no")


def count_daily_departures(trips: DataFrame) -> DataFrame:
    """Count ``departures`` per ``station_id`` and ``trip_date``, omitting days with none."""
    counts = count_trips(
        filter_not_null(trips, START, "start_time"),
        F.col(START).alias("station_id"),
        day_of(F.col("start_time")).alias("trip_date"),
    )
    return counts.withColumnRenamed("trip_count", "departures")


def detect_demand_spikes(
    trips: DataFrame,
    lookback_weeks: int = 4,
    factor: float = 3.0,
    min_departures: int = 5,
) -> DataFrame:
    """Find days on which a station's departures were at least ``factor`` times its baseline.

    The baseline is the mean for the same weekday over the previous ``lookback_weeks`` weeks. Days
    too early in the dataset to have a full lookback window are excluded.
    """
    day_no = F.col("day_no")
    departures = F.col("departures")
    daily_counts = count_daily_departures(trips).withColumn(
        "day_no", F.unix_date("trip_date")
    )
    # Referencing the count keeps both ``daily_counts`` subplans identical, so Spark scans the trips
    # only once.
    first_day = daily_counts.filter(departures > 0).agg(F.min(day_no)).scalar()
    weekday_window = Window.partitionBy("station_id", F.weekday("trip_date")).orderBy(
        day_no
    )
    lookback_total = F.zeroifnull(
        F.sum(departures).over(weekday_window.rangeBetween(-7 * lookback_weeks, -7))
    )
    return (
        daily_counts.withColumn("usual_departures", lookback_total / lookback_weeks)
        .filter(
            (departures >= min_departures)
            & (departures >= factor * F.col("usual_departures"))
        )
        .filter(day_no >= first_day + 7 * lookback_weeks)
        .drop("day_no")
    )
