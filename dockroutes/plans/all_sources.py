"""Consolidate rides from all sources into one route table and build the system-wide report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.operators.dock_events import pair_events
from dockroutes.operators.filters import (
    filter_by_period,
    filter_complete_routes,
    with_start_month,
)
from dockroutes.operators.ranking import rank_routes
from dockroutes.operators.riders import latest_documents
from dockroutes.periods import Period
from dockroutes.results import JobResult, finish_job
from dockroutes.schemas import DATE, ROUTE, START_MONTH, TEXT, TIME, build_schema
from dockroutes.sources.tables import read_table
from dockroutes.sources.trip_files import read_trip_files
from dockroutes.storage import files

SOURCES = ("table", "file", "document", "dock")
SAVED_RIDES_SCHEMA = build_schema(
    start_time=TIME,
    start_station_id=TEXT,
    end_station_id=TEXT,
    source=TEXT,
    start_month=DATE,
)


def overwrite_source_rides(rides: DataFrame, source: str, output: str) -> None:
    """Overwrite the route table's partition for ``source`` with ``rides``."""
    rebalanced = with_start_month(rides.select("start_time", *ROUTE)).hint(
        "rebalance", START_MONTH
    )
    files.write_table(rebalanced, f"{output}/routes/source={source}", [START_MONTH])


def run_all_sources_report(
    spark: SparkSession,
    period: Period,
    output: str,
    trips: str | None = None,
    trip_files: str | None = None,
    user_docs: str | None = None,
    dock_events: str | None = None,
    line_end: str | None = None,
) -> JobResult:
    """Load the given sources into ``<output>/routes`` and count the period's rides per route.

    Omitted sources keep their rides from earlier runs and are still counted. Rides are not
    deduplicated across sources. The sorted counts, with a per-source breakdown, are written to
    ``<output>/report``.
    """
    files.require_output(output)
    if trips:
        overwrite_source_rides(read_table(spark, trips, "trips"), "table", output)
    if trip_files:
        overwrite_source_rides(
            read_trip_files(spark, trip_files, line_end), "file", output
        )
    if user_docs:
        documents = latest_documents(read_table(spark, user_docs, "user_docs"))
        overwrite_source_rides(documents.select(F.inline("routes")), "document", output)
    if dock_events:
        overwrite_source_rides(
            pair_events(read_table(spark, dock_events, "dock_events")), "dock", output
        )

    rides = filter_complete_routes(
        filter_by_period(
            files.read_parquet_if_exists(spark, f"{output}/routes", SAVED_RIDES_SCHEMA),
            period,
        )
    )
    source_counts = (
        F.count_if(F.col("source") == name).alias(f"{name}_count") for name in SOURCES
    )
    counts = rides.groupBy(*ROUTE).agg(*source_counts, F.count("*").alias("trip_count"))
    report = files.save_table(
        rank_routes(counts).orderBy("route_rank"), f"{output}/report"
    )
    return finish_job("all sources report", report)
