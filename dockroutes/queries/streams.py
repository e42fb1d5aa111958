"""Queries that backfill each streaming job from an archived table and return its final table.

The archive is replayed in several batches, and the job stops and resumes between them.
"""

from pyspark.sql import DataFrame, SparkSession

from dockroutes.queries.fleet import PAIRING_SQL, RIDE_EVENTS_SQL
from dockroutes.queries.ingest import INGEST_TRIPS_CSV_SQL
from dockroutes.queries.reports import BATCH_REQUESTS_SQL
from dockroutes.queries.standard import (
    ALL_ROUTE_COUNTS_SQL,
    MOST_USED_SQL,
    ROUTE_SQL,
    ROUTED_TRIPS_SQL,
)
from dockroutes.sources.replay import replay_lines, replay_table
from dockroutes.sources.tables import load_table
from dockroutes.storage.scratch import new_scratch_path, scratch_scope
from dockroutes.streaming import docks, trips
from dockroutes.streaming.job import StreamJob

TIMELY_EVENTS_SQL = f"""(
    SELECT * FROM {RIDE_EVENTS_SQL} WHERE received_at <= event_time + INTERVAL 24 HOURS
)"""


def _backfill(job: StreamJob, data_dir: str, table_name: str) -> DataFrame:
    archive_df = load_table(job.spark, data_dir, table_name)
    with scratch_scope(job.spark):
        replay = (
            replay_lines(archive_df)
            if table_name == "trip_lines"
            else replay_table(archive_df, table_name)
        )
        return job.backfill(replay).rows


def capture_routes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append trips from streamed CSV lines to the route table and return it."""
    return _backfill(
        trips.TripIngestionJob(spark, new_scratch_path(spark)), data_dir, "trip_lines"
    )


CAPTURE_ROUTES_STREAM_SQL = INGEST_TRIPS_CSV_SQL


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route table with redelivered trips deduplicated."""
    return _backfill(
        trips.TripDeduplicationJob(spark, new_scratch_path(spark)), data_dir, "trips"
    )


STREAM_DEDUPE_TRIPS_SQL = f"""
SELECT DISTINCT trip_id, user_id, start_time, {ROUTE_SQL}, saved_at FROM trips
"""


def stream_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals per route."""
    return _backfill(
        trips.RouteTotalsJob(spark, new_scratch_path(spark)), data_dir, "trips"
    )


STREAM_ROUTE_COUNTS_SQL = f"""
SELECT {ROUTE_SQL}, count(*) AS trip_count,
    min(start_time) AS first_start, max(start_time) AS last_start
FROM {ROUTED_TRIPS_SQL} GROUP BY ALL
"""


def stream_top_routes_per_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current top 10 routes per start station."""
    return _backfill(
        trips.TopRoutesJob(spark, new_scratch_path(spark)), data_dir, "trips"
    )


STREAM_TOP_ROUTES_PER_START_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY start_station_id {MOST_USED_SQL}) AS route_rank
FROM {ALL_ROUTE_COUNTS_SQL} QUALIFY route_rank <= 10
"""


def stream_standing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current results for the start-station requests."""
    requests_df = load_table(spark, data_dir, "requests")
    job = trips.StationRequestsJob(spark, new_scratch_path(spark), requests_df)
    return _backfill(job, data_dir, "trips")


STREAM_STANDING_REQUESTS_SQL = f"""
SELECT request_id, far_station_id AS end_station_id, trip_count
FROM ({BATCH_REQUESTS_SQL}) WHERE job_name = 'start'
"""


def stream_trending_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 routes for each seven-day sliding window."""
    return _backfill(
        trips.TrendingRoutesJob(spark, new_scratch_path(spark)), data_dir, "trips"
    )


STREAM_TRENDING_ROUTES_SQL = f"""
WITH counts AS (
    SELECT start_time::DATE - days_in::INTEGER AS window_start, {ROUTE_SQL}, count(*) AS trip_count
    FROM (SELECT *, unnest(range(7)) AS days_in FROM {ROUTED_TRIPS_SQL})
    WHERE saved_at <= start_time + INTERVAL 48 HOURS GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start {MOST_USED_SQL}) AS route_rank,
    {ROUTE_SQL}, trip_count
FROM counts QUALIFY route_rank <= 10
"""


def stream_pair_dock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair dock events into trips, allowing out-of-order events up to 24 hours late."""
    return _backfill(
        docks.EventPairingJob(spark, new_scratch_path(spark)), data_dir, "dock_events"
    )


STREAM_PAIR_DOCK_EVENTS_SQL = f"WITH events AS {TIMELY_EVENTS_SQL} {PAIRING_SQL}"


def stream_hourly_station_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current pickup and return counts per station and hour."""
    return _backfill(
        docks.HourlyStationFlowJob(spark, new_scratch_path(spark)),
        data_dir,
        "dock_events",
    )


STREAM_HOURLY_STATION_FLOW_SQL = f"""
SELECT station_id, date_trunc('hour', event_time) AS hour_start,
    count(*) FILTER (kind = 'pickup') AS pickup_count,
    count(*) FILTER (kind = 'return') AS return_count
FROM {RIDE_EVENTS_SQL}
WHERE station_id IS NOT NULL AND received_at <= event_time + INTERVAL 3 HOURS GROUP BY ALL
"""


def stream_board_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known station and state of each board."""
    return _backfill(
        docks.BoardStatusJob(spark, new_scratch_path(spark)), data_dir, "dock_events"
    )


STREAM_BOARD_STATUS_SQL = f"""
SELECT board_id, event_id AS last_event_id, event_time AS last_event_time, station_id,
    CASE kind WHEN 'pickup' THEN 'riding' ELSE 'docked' END AS board_state
FROM {RIDE_EVENTS_SQL} WHERE board_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY board_id ORDER BY event_time DESC, event_id DESC) = 1
"""


def stream_overdue_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for pickups whose board was not returned within two hours."""
    return _backfill(
        docks.OverdueAlertsJob(spark, new_scratch_path(spark)), data_dir, "dock_events"
    )


STREAM_OVERDUE_PICKUPS_SQL = f"""
WITH events AS {TIMELY_EVENTS_SQL}
SELECT event_id, board_id, user_id, station_id, event_time FROM events p
WHERE kind = 'pickup' AND board_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM events r WHERE r.kind = 'return' AND r.board_id = p.board_id
        AND (r.event_time, r.event_id) > (p.event_time, p.event_id)
        AND r.event_time <= p.event_time + INTERVAL 2 HOURS
)
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ride sessions, including open sessions."""
    return _backfill(
        docks.UserSessionsJob(spark, new_scratch_path(spark)), data_dir, "dock_events"
    )


STREAM_USER_SESSIONS_SQL = f"""
WITH flagged AS (
    SELECT *, event_time > INTERVAL 30 MINUTES
        + lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS begins
    FROM {TIMELY_EVENTS_SQL} WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY event_time, event_id)
        AS session_no
    FROM flagged
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count, count(*) FILTER (kind = 'pickup') AS pickup_count
FROM numbered GROUP BY user_id, session_no
"""
