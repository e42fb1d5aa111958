"""Fleet queries: dock event pairing, board relocations and peak concurrency."""

from pyspark.sql import DataFrame, SparkSession

from dockroutes.operators import flows
from dockroutes.operators.dock_events import find_unpaired_events
from dockroutes.plans import returns
from dockroutes.queries.standard import (
    COLD_SEASON,
    IN_SEASON_SQL,
    MOST_USED_SQL,
    ROUTE_SQL,
)
from dockroutes.schemas import START_MONTH
from dockroutes.sources.tables import load_table, get_table_path
from dockroutes.storage.scratch import new_scratch_path

RIDE_EVENTS_SQL = """(
    SELECT DISTINCT * FROM dock_events WHERE event_time IS NOT NULL AND kind IN ('pickup', 'return')
)"""
# Pairs pickups with returns. Expects a relation named `events`.
PAIRING_SQL = """
SELECT p.event_id AS pickup_event_id, r.event_id AS return_event_id, p.board_id, p.user_id,
    p.event_time AS start_time, p.station_id AS start_station_id,
    r.event_time AS end_time, r.station_id AS end_station_id
FROM (
    SELECT *, lead(event_id) OVER (PARTITION BY board_id ORDER BY event_time, event_id) AS next_id
    FROM events WHERE board_id IS NOT NULL
) p JOIN events r ON r.event_id = p.next_id
WHERE p.kind = 'pickup' AND r.kind = 'return'
"""


def pair_dock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route table by pairing each board return with its immediately preceding pickup."""
    events_path = get_table_path(data_dir, "dock_events")
    return returns.save_paired_trips(
        spark, events_path, new_scratch_path(spark)
    ).rows.drop(START_MONTH)


PAIR_DOCK_EVENTS_SQL = f"WITH events AS {RIDE_EVENTS_SQL} {PAIRING_SQL}"


def returns_to_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranked cold-season route counts from raw dock events."""
    events_path = get_table_path(data_dir, "dock_events")
    return returns.run_returns_report(
        spark, events_path, COLD_SEASON, new_scratch_path(spark)
    ).rows


RETURNS_TO_ROUTE_REPORT_SQL = f"""
SELECT *, row_number() OVER ({MOST_USED_SQL}) AS route_rank FROM (
    SELECT {ROUTE_SQL}, count(*) AS trip_count FROM ({PAIR_DOCK_EVENTS_SQL})
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND {IN_SEASON_SQL}
    GROUP BY ALL
)
"""


def unmatched_dock_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dock events that cannot be paired into a trip, with the reason for each."""
    return find_unpaired_events(load_table(spark, data_dir, "dock_events"))


UNMATCHED_DOCK_EVENTS_SQL = f"""
WITH pairs AS ({PAIR_DOCK_EVENTS_SQL}), usable AS (
    SELECT event_id,
        lead(event_id) OVER (PARTITION BY board_id ORDER BY event_time, event_id) IS NULL AS is_last
    FROM {RIDE_EVENTS_SQL} WHERE board_id IS NOT NULL
)
SELECT DISTINCT event_id, board_id, event_time, station_id,
    CASE
        WHEN is_last IS NULL THEN 'unusable'
        WHEN kind = 'return' THEN 'no_pickup'
        WHEN is_last THEN 'still_out'
        ELSE 'no_return'
    END AS reason
FROM dock_events LEFT JOIN usable USING (event_id)
WHERE kind IS DISTINCT FROM 'service'
    AND event_id NOT IN (SELECT unnest([pickup_event_id, return_event_id]) FROM pairs)
"""


def board_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unrecorded board relocations per route, inferred from consecutive trips."""
    return flows.find_relocations(load_table(spark, data_dir, "trips"))


BOARD_RELOCATIONS_SQL = """
WITH gaps AS (
    SELECT board_id, start_station_id AS to_station_id,
        lag(end_station_id) OVER (PARTITION BY board_id ORDER BY start_time, trip_id)
            AS from_station_id
    FROM (SELECT DISTINCT * FROM trips WHERE board_id IS NOT NULL AND start_time IS NOT NULL)
)
SELECT from_station_id, to_station_id, count(*) AS move_count,
    count(DISTINCT board_id) AS board_count
FROM gaps WHERE from_station_id <> to_station_id GROUP BY ALL
"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day for fleet sizing."""
    return flows.compute_daily_peak_concurrency(load_table(spark, data_dir, "trips"))


PEAK_CONCURRENT_TRIPS_SQL = """
WITH rides AS (SELECT DISTINCT * FROM trips WHERE end_time > start_time), loads AS (
    SELECT *, sum(change) OVER (ORDER BY moment)::BIGINT AS under_way FROM (
        SELECT start_time AS moment, 1 AS change FROM rides UNION ALL SELECT end_time, -1 FROM rides
    )
)
SELECT moment::DATE AS trip_date, count(*) AS started_count, max(under_way) AS peak_count,
    first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM loads WHERE change = 1 GROUP BY ALL
"""
