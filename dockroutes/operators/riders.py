"""User-level trip analytics: favourite routes, commutes and journeys."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.functions.times import day_of
from dockroutes.operators.counts import count_routes, count_user_routes
from dockroutes.operators.filters import (
    filter_not_null,
    filter_by_period,
    filter_complete_routes,
)
from dockroutes.operators.ordered import OrderedGroups
from dockroutes.operators.ranking import count_desc_sort_keys
from dockroutes.periods import Period
from dockroutes.schemas import END, ROUTE, START

TRIP_ORDER = ("start_time", "trip_id")


def get_favourite_routes(trips: DataFrame) -> DataFrame:
    """Return each user's most used route and its share of their trips."""
    user_stats = (
        count_user_routes(trips)
        .groupBy("user_id")
        .agg(
            F.min(F.struct(*count_desc_sort_keys())).alias("favourite"),
            F.max("trip_count").alias("route_trips"),
            F.sum("trip_count").alias("user_trips"),
            F.count("*").alias("route_count"),
        )
    )
    return user_stats.select(
        "user_id",
        *(f"favourite.{station_col}" for station_col in ROUTE),
        "route_trips",
        "user_trips",
        "route_count",
        (F.col("route_trips") / F.col("user_trips")).alias("route_share"),
    )


def find_commutes(trips: DataFrame, min_days: int = 3) -> DataFrame:
    """Find routes on which a user made a same-day round trip on at least ``min_days`` days.

    Both directions of a station pair are aggregated into one row per user and day. A direction
    qualifies if its first trip precedes the last trip in the other, which avoids a self-join.
    """
    start = F.col(START)
    end = F.col(END)
    start_time = F.col("start_time")
    forward_time = F.when(start < end, start_time)
    reverse_time = F.when(start > end, start_time)
    daily_pairs = (
        filter_complete_routes(trips, "user_id", "start_time")
        .filter(start != end)
        .groupBy(
            "user_id",
            F.least(start, end).alias("lesser"),
            F.greatest(start, end).alias("greater"),
            day_of(start_time).alias("day"),
        )
        .agg(
            (F.min(forward_time) < F.max(reverse_time)).alias("up_and_back"),
            (F.min(reverse_time) < F.max(forward_time)).alias("down_and_back"),
        )
    )

    def build_direction(start_col: str, end_col: str, flag_col: str) -> Column:
        return F.struct(
            F.col(start_col).alias(START),
            F.col(end_col).alias(END),
            F.col(flag_col).alias("commuted"),
        )

    directions = F.array(
        build_direction("lesser", "greater", "up_and_back"),
        build_direction("greater", "lesser", "down_and_back"),
    )
    return (
        daily_pairs.select("user_id", "day", F.inline(directions))
        .filter("commuted")
        .groupBy("user_id", *ROUTE)
        .agg(
            F.count("*").alias("commute_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter(F.col("commute_days") >= min_days)
    )


def build_journeys(
    trips: DataFrame, max_gap: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Sessionize each user's trips into journeys, merging legs separated by a board swap.

    A trip continues the journey if it starts at the previous trip's end station, no earlier than
    that trip's end time and at most ``max_gap`` after it.
    """
    legs = (
        filter_complete_routes(trips, "user_id")
        .filter(F.col("end_time") >= F.col("start_time"))
        .select("trip_id", "user_id", "start_time", "end_time", *ROUTE)
    )
    previous_end_time = F.col("before.end_time")
    is_continuation = (F.col(START) == F.col(f"before.{END}")) & F.col(
        "start_time"
    ).between(previous_end_time, previous_end_time + max_gap)
    sessionized_legs = (
        OrderedGroups.of(legs, ["user_id"], TRIP_ORDER, drop_copies=True)
        .with_previous("before", "end_time", END)
        .with_running_total("journey_no", F.when(is_continuation, 0).otherwise(1))
        .rows()
    )
    journeys = sessionized_legs.groupBy("user_id", "journey_no").agg(
        F.min(F.struct(*TRIP_ORDER, START)).alias("first"),
        F.max(F.struct(*TRIP_ORDER, "end_time", END)).alias("last"),
        F.count("*").alias("leg_count"),
    )
    return journeys.select(
        F.col("first.trip_id").alias("first_trip_id"),
        "user_id",
        "first.start_time",
        f"first.{START}",
        "last.end_time",
        f"last.{END}",
        "leg_count",
    )


def latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document for each non-null ``user_id``.

    Null timestamps sort earliest, and ties are broken by the highest ``doc_id``. Only the id and
    timestamp columns are used to select it, so outdated route arrays are never unpacked.
    """
    latest_ids = (
        filter_not_null(documents, "user_id")
        .groupBy("user_id")
        .agg(F.max(F.struct("updated_at", "doc_id"))["doc_id"].alias("doc_id"))
    )
    return documents.join(latest_ids.select("doc_id"), "doc_id", "left_semi")


def count_latest_document_routes(documents: DataFrame, period: Period) -> DataFrame:
    """Count the period's rides per route in each user's latest document, keeping its ``doc_id``."""
    rides = latest_documents(documents).select("user_id", "doc_id", F.inline("routes"))
    return count_routes(filter_by_period(rides, period), "user_id", "doc_id")
