"""Streaming jobs for dock events, which can arrive duplicated and out of order.

Events arrive in ``received_at`` order, to within ``DELIVERY_JITTER``. That timestamp comes from the
store's own clock, so it drives the watermark; a dock with a fast clock cannot make other events
late. An event received more than a job's ``lateness`` after its event time goes to the job's
``late`` table. No future on-time event can therefore precede the *watermark*: the latest
``received_at`` minus the jitter and the lateness. Results before the watermark are final.

A delivery that violates this ordering cannot change finalized results; its events also go to
``late``. Events are deduplicated against the IDs in ``seen``, so each one is processed or recorded
as late exactly once.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.functions.times import (
    EPOCH,
    epoch_seconds,
    month_of,
    timestamp_ntz_literal,
)
from dockroutes.operators import dock_events as docks
from dockroutes.operators.filters import with_start_month
from dockroutes.schemas import (
    DATE,
    DOCK_EVENTS_SCHEMA,
    LONG,
    PAIRED_TRIPS_SCHEMA,
    START_MONTH,
    TEXT,
    TIME,
    extend_schema,
    build_schema,
)
from dockroutes.storage.scratch import materialize, materialize_with_metrics
from dockroutes.storage.table import MonthlyTable
from dockroutes.streaming.batches import (
    BatchLog,
    BatchStateTable,
    MergeOnReadTable,
    Watermark,
)
from dockroutes.streaming.job import MicroBatchJob

DELIVERY_JITTER = timedelta(hours=1)
FINAL_BATCH = "closing"

SEEN_EVENTS_SCHEMA = build_schema(
    event_id=LONG, received_second=LONG, received_month=DATE
)
PENDING_EVENTS_SCHEMA = build_schema(
    event_id=LONG,
    board_id=TEXT,
    user_id=TEXT,
    event_time=TIME,
    kind=TEXT,
    station_id=TEXT,
)
BOARD_STATES_SCHEMA = build_schema(
    board_id=TEXT,
    last_event_id=LONG,
    last_event_time=TIME,
    station_id=TEXT,
    board_state=TEXT,
)
HOURLY_FLOW_SCHEMA = build_schema(
    station_id=TEXT, hour_start=TIME, pickup_count=LONG, return_count=LONG
)
ALERTS_SCHEMA = build_schema(
    event_id=LONG, board_id=TEXT, user_id=TEXT, station_id=TEXT, event_time=TIME
)
SESSIONS_SCHEMA = build_schema(
    user_id=TEXT,
    session_start=TIME,
    session_end=TIME,
    event_count=LONG,
    pickup_count=LONG,
)


class BoardStatusJob(MicroBatchJob):
    """Track each board's last known station and state.

    The streaming state holds the latest event per board. Duplicates and older events cannot
    replace it, so late events do not need to be dropped.
    """

    keeps_state = True

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.table = MergeOnReadTable(
            spark, f"{output}/boards", BOARD_STATES_SCHEMA, ["board_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return docks.get_board_states(stream)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)

    def rows(self) -> DataFrame:
        return self.table.read()


class WatermarkedEventsJob(MicroBatchJob):
    """Base job that deduplicates pickups and returns and writes late events to a separate table."""

    # ID column that an event must have to be processed by this job.
    owner = "board_id"
    # Whether results before the watermark are final. If so, a delivery must be ingested as a whole.
    settles = True

    def __init__(self, spark: SparkSession, output: str, lateness: timedelta) -> None:
        super().__init__(spark, output)
        self.lateness = lateness
        self.late = BatchLog(spark, f"{output}/late", DOCK_EVENTS_SCHEMA)
        self.seen = BatchLog(
            spark, f"{output}/seen", SEEN_EVENTS_SCHEMA, "received_month"
        )
        self.horizon = Watermark(spark, f"{output}/_HORIZON")

    @abstractmethod
    def take(self, events: DataFrame, watermark: datetime, batch_id: int) -> None:
        """Process a batch's on-time events. No event in a later batch precedes ``watermark``."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(docks.is_ride_event(self.owner))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        received_at = F.col("received_at")
        event_time = F.col("event_time")
        min_received, max_received = batch_df.agg(
            *(epoch_seconds(agg_fn(received_at)) for agg_fn in (F.min, F.max))
        ).first()
        if min_received is None:
            return
        is_late = received_at > event_time + self.lateness
        if self.settles:
            is_late |= event_time < timestamp_ntz_literal(self.horizon.before(batch_id))
        new_events = batch_df.distinct().join(
            self._seen_in(min_received, max_received, batch_id), "event_id", "left_anti"
        )
        events, metrics = materialize_with_metrics(
            new_events, self.spark, late=F.count_if(is_late)
        )

        received_cols = {
            "received_second": epoch_seconds(received_at),
            "received_month": month_of(received_at),
        }
        self.seen.append(events.withColumns(received_cols), batch_id)
        if metrics["late"]:
            self.late.append(events.filter(is_late), batch_id)
        candidate_watermark = (
            EPOCH + timedelta(seconds=max_received) - DELIVERY_JITTER - self.lateness
        )
        watermark = self.horizon.advance(candidate_watermark, batch_id)
        self.take(events.filter(~is_late).drop("received_at"), watermark, batch_id)

    def _seen_in(
        self, min_received: int, max_received: int, before_batch: int
    ) -> DataFrame:
        """Return previously seen event IDs received within an inclusive range of epoch seconds.

        Duplicates share the original's ``received_at``, so only this range needs to be checked.
        """
        month_bounds = (
            month_of(timestamp_ntz_literal(EPOCH + timedelta(seconds=bound)))
            for bound in (min_received, max_received)
        )
        seen_events = self.seen.read(before_batch).filter(
            F.col("received_month").between(*month_bounds)
        )
        return seen_events.filter(
            F.col("received_second").between(min_received, max_received)
        )

    def metrics(self) -> dict[str, Any]:
        return {"late_events": self.late.read().count()}


class HourlyStationFlowJob(WatermarkedEventsJob):
    """Maintain pickup and return counts per station and hour, including the current hour.

    Counts can be incremented at any time, so delivery order does not matter.
    """

    owner = "station_id"
    settles = False

    def __init__(
        self, spark: SparkSession, output: str, lateness: timedelta = timedelta(hours=3)
    ) -> None:
        super().__init__(spark, output, lateness)
        self.table = MonthlyTable(
            spark, f"{output}/hours", HOURLY_FLOW_SCHEMA, "hour_start"
        )

    def take(self, events: DataFrame, watermark: datetime, batch_id: int) -> None:
        counts = docks.hourly_station_counts(events)
        self.table.add(counts, ["station_id", "hour_start"], f"batch-{batch_id}")

    def rows(self) -> DataFrame:
        return self.table.read()


class EventPairingJob(WatermarkedEventsJob):
    """Append a trip for each return that directly follows a pickup, once their order is final.

    Events at or after the watermark are buffered for the next batch, along with each board's
    open pickup.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lateness: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, output, lateness)
        partitioned_schema = extend_schema(PAIRED_TRIPS_SCHEMA, start_month=DATE)
        self.routes = BatchLog(
            spark, f"{output}/routes", partitioned_schema, START_MONTH
        )
        self.waiting = BatchStateTable(
            spark, f"{output}/waiting", PENDING_EVENTS_SCHEMA
        )

    def take(self, events: DataFrame, watermark: datetime, batch_id: int) -> None:
        all_events = self.waiting.read(batch_id).unionByName(events)
        is_final = F.col("event_time") < timestamp_ntz_literal(watermark)
        self.routes.append(
            with_start_month(docks.pair_events(all_events.filter(is_final))), batch_id
        )
        open_pickups = docks.get_latest_events(all_events.filter(is_final)).filter(
            F.col("kind") == docks.PICKUP
        )
        self.waiting.write(
            all_events.filter(~is_final).unionByName(open_pickups), batch_id
        )

    def settle(self) -> None:
        self.routes.append(
            with_start_month(docks.pair_events(self.waiting.read())), FINAL_BATCH
        )

    def rows(self) -> DataFrame:
        return self.routes.read().drop(START_MONTH)


class OverdueAlertsJob(WatermarkedEventsJob):
    """Append an alert, exactly once, for each pickup whose board is not returned in time.

    A pickup is buffered until the watermark passes its deadline, so alerts are never retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        max_duration: timedelta = timedelta(hours=2),
        lateness: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, output, lateness)
        self.allowed = max_duration
        self.alerts = BatchLog(spark, f"{output}/alerts", ALERTS_SCHEMA)
        self.waiting = BatchStateTable(
            spark, f"{output}/waiting", PENDING_EVENTS_SCHEMA
        )

    def take(self, events: DataFrame, watermark: datetime, batch_id: int) -> None:
        all_events = self.waiting.read(batch_id).unionByName(events)
        is_past_deadline = F.col("event_time") < timestamp_ntz_literal(
            watermark - self.allowed
        )
        self.alerts.append(
            docks.find_overdue_pickups(all_events, self.allowed).filter(
                is_past_deadline
            ),
            batch_id,
        )
        self.waiting.write(all_events.filter(~is_past_deadline), batch_id)

    def settle(self) -> None:
        self.alerts.append(
            docks.find_overdue_pickups(self.waiting.read(), self.allowed), FINAL_BATCH
        )

    def rows(self) -> DataFrame:
        return self.alerts.read()


class UserSessionsJob(WatermarkedEventsJob):
    """Sessionize each user's events, starting a new session after more than ``gap`` of inactivity.

    A session stays in ``open`` until no event can extend it, then is appended to ``sessions``.
    Spark's session windows would not expose open sessions and would send all events of a shared
    account to a single task.
    """

    owner = "user_id"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        gap: timedelta = timedelta(minutes=30),
        lateness: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, output, lateness)
        self.gap = gap
        self.ended = BatchLog(spark, f"{output}/sessions", SESSIONS_SCHEMA)
        self.open = BatchStateTable(spark, f"{output}/open", SESSIONS_SCHEMA)

    def take(self, events: DataFrame, watermark: datetime, batch_id: int) -> None:
        sessions = materialize(
            docks.extend_sessions(self.open.read(batch_id), events, self.gap)
        )
        has_ended = F.col("session_end") < timestamp_ntz_literal(watermark - self.gap)
        self.ended.append(sessions.filter(has_ended), batch_id)
        self.open.write(sessions.filter(~has_ended), batch_id)

    def rows(self) -> DataFrame:
        return self.ended.read().unionByName(self.open.read())
