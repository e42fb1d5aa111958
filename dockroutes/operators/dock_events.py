"""Derive trips, alerts, sessions and board states from dock events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockroutes.functions.times import epoch_seconds, hour_start
from dockroutes.operators.ordered import OrderedGroups
from dockroutes.operators.skew import prepare_skew_join_lookup

PICKUP = "pickup"
RETURN = "return"
SERVICE = "service"
EVENT_ORDER = ("event_time", "event_id")
EVENT_COLUMNS = ("event_id", "board_id", "user_id", "event_time", "kind", "station_id")


def is_ride_event(id_col: str = "board_id") -> Column:
    """Return a null-safe predicate for pickups and returns with an event time and ``id_col``."""
    has_id_and_time = F.col(id_col).isNotNull() & F.col("event_time").isNotNull()
    return (
        has_id_and_time & F.col("kind").isNotNull() & F.col("kind").isin(PICKUP, RETURN)
    )


def _build_board_histories(events: DataFrame) -> OrderedGroups:
    ride_events = events.filter(is_ride_event())
    return OrderedGroups.of(ride_events, ["board_id"], EVENT_ORDER, drop_copies=True)


def pair_events(events: DataFrame) -> DataFrame:
    """Build a trip for each return that directly follows a pickup of the same board.

    The user, start time and start station come from the pickup. Unpaired events are dropped.
    """
    histories = _build_board_histories(events.select(*EVENT_COLUMNS)).with_previous(
        "before", "kind", "event_id", "user_id", "event_time", "station_id"
    )
    returns = histories.rows().filter(
        (F.col("kind") == RETURN) & (F.col("before.kind") == PICKUP)
    )
    return returns.select(
        F.col("before.event_id").alias("pickup_event_id"),
        F.col("event_id").alias("return_event_id"),
        "board_id",
        F.col("before.user_id").alias("user_id"),
        F.col("before.event_time").alias("start_time"),
        F.col("before.station_id").alias("start_station_id"),
        F.col("event_time").alias("end_time"),
        F.col("station_id").alias("end_station_id"),
    )


def find_unpaired_events(events: DataFrame) -> DataFrame:
    """Return non-service events that are not part of a trip, each with a ``reason``."""
    output_cols = ["event_id", "board_id", "event_time", "station_id"]
    histories = _build_board_histories(events.select(*output_cols, "kind"))
    with_adjacent = (
        histories.with_previous("before", "kind").with_next("after", "kind").rows()
    )
    kind = F.col("kind")
    reason = (
        F.when((kind == RETURN) & ~F.col("before.kind").eqNullSafe(PICKUP), "no_pickup")
        .when((kind == PICKUP) & (F.col("after.kind") == PICKUP), "no_return")
        .when((kind == PICKUP) & F.col("after").isNull(), "still_out")
    )
    unpaired = with_adjacent.select(*output_cols, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    invalid = (
        events.filter(~is_ride_event() & ~kind.eqNullSafe(SERVICE))
        .select(*output_cols)
        .distinct()
    )
    return unpaired.unionByName(invalid.withColumn("reason", F.lit("unusable")))


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest pickup or return for each board. Supports batch and streaming input."""
    latest = F.max(F.struct(*EVENT_ORDER, "kind", "user_id", "station_id")).alias(
        "latest"
    )
    latest_per_board = events.filter(is_ride_event()).groupBy("board_id").agg(latest)
    return latest_per_board.select("board_id", "latest.*").select(*EVENT_COLUMNS)


def get_board_states(events: DataFrame) -> DataFrame:
    """Return each board's last known station and state (``riding`` or ``docked``)."""
    return get_latest_events(events).select(
        "board_id",
        F.col("event_id").alias("last_event_id"),
        F.col("event_time").alias("last_event_time"),
        "station_id",
        F.when(F.col("kind") == PICKUP, "riding")
        .otherwise("docked")
        .alias("board_state"),
    )


def find_overdue_pickups(events: DataFrame, max_duration: timedelta) -> DataFrame:
    """Find pickups with no subsequent return of the same board within ``max_duration``.

    Events are assigned to time buckets of length ``max_duration``. Only the last return in a
    pickup's bucket and the first in the next bucket matter, so each pickup joins to one aggregated
    row instead of many returns.
    """
    ride_events = events.filter(is_ride_event())
    time_bucket = F.floor(
        epoch_seconds(F.col("event_time")) / int(max_duration.total_seconds())
    )
    bucket_offset = F.col("slots_ahead")
    returns = (
        ride_events.filter(F.col("kind") == RETURN)
        .withColumn("slots_ahead", F.explode(F.lit([0, 1])))
        .groupBy("board_id", (time_bucket - bucket_offset).alias("slot"))
        .agg(
            F.max(F.when(bucket_offset == 0, F.struct(*EVENT_ORDER))).alias(
                "last_in_slot"
            ),
            F.min(F.when(bucket_offset == 1, F.col("event_time"))).alias(
                "first_in_next"
            ),
        )
    )
    is_returned = (F.col("last_in_slot") > F.struct(*EVENT_ORDER)) | (
        F.col("first_in_next") <= F.col("event_time") + max_duration
    )
    pickups = ride_events.filter(F.col("kind") == PICKUP).withColumn(
        "slot", time_bucket
    )
    return (
        pickups.join(prepare_skew_join_lookup(returns), ["board_id", "slot"], "left")
        .filter(~is_returned.eqNullSafe(True))
        .select("event_id", "board_id", "user_id", "station_id", "event_time")
        .distinct()
    )


def hourly_station_counts(events: DataFrame) -> DataFrame:
    """Count pickups and returns per station and wall-clock hour. Expects deduplicated events."""
    return events.groupBy(
        "station_id", hour_start(F.col("event_time")).alias("hour_start")
    ).agg(
        F.count_if(F.col("kind") == PICKUP).alias("pickup_count"),
        F.count_if(F.col("kind") == RETURN).alias("return_count"),
    )


def _merge_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    merged = sessions.groupBy("user_id", group_key.alias("part")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("pickup_count").alias("pickup_count"),
    )
    return merged.drop("part")


def extend_sessions(
    sessions: DataFrame, events: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge deduplicated events into user sessions, splitting on inactivity longer than ``gap``.

    A user's events in one time bucket of length ``gap`` always share a session, so they are
    pre-aggregated. The window then processes at most one new row per user and bucket, regardless
    of how many events an account produces.
    """
    single_event_sessions = events.select(
        "user_id",
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"),
        F.lit(1).alias("event_count"),
        (F.col("kind") == PICKUP).cast("int").alias("pickup_count"),
    )
    time_bucket = F.floor(
        epoch_seconds(F.col("session_start")) / int(gap.total_seconds())
    )
    partial_sessions = sessions.unionByName(
        _merge_sessions(single_event_sessions, time_bucket)
    )

    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = partial_sessions.withColumn(
        "begins", F.col("session_start") > max_previous_end + gap
    ).withColumn("session_no", F.count_if("begins").over(user_window))
    return _merge_sessions(numbered, F.col("session_no"))
