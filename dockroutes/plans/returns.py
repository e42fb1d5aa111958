"""Jobs that pair dock events into one trip per board return and report route counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockroutes.operators.counts import count_routes
from dockroutes.operators.dock_events import pair_events
from dockroutes.operators.filters import filter_by_period, with_start_month
from dockroutes.operators.ranking import rank_routes
from dockroutes.periods import Period
from dockroutes.results import JobResult, finish_job
from dockroutes.schemas import (
    DATE,
    PAIRED_TRIPS_SCHEMA,
    RANKED_ROUTES_SCHEMA,
    START_MONTH,
    extend_schema,
)
from dockroutes.sources.tables import read_table
from dockroutes.storage import files
from dockroutes.storage.steps import RestartableRun

ROUTE_TABLE = extend_schema(PAIRED_TRIPS_SCHEMA, start_month=DATE)


def _build_paired_trips(spark: SparkSession, dock_events: str) -> DataFrame:
    paired_trips = pair_events(read_table(spark, dock_events, "dock_events"))
    return with_start_month(paired_trips).hint("rebalance", START_MONTH)


def save_paired_trips(spark: SparkSession, dock_events: str, output: str) -> JobResult:
    """Pair all dock events into trips and overwrite the route table at ``<output>/routes``."""
    files.require_output(output)
    routes = files.save_table(
        _build_paired_trips(spark, dock_events), f"{output}/routes", [START_MONTH]
    )
    return finish_job("event pairing", routes)


def run_returns_report(
    spark: SparkSession, dock_events: str, period: Period, output: str
) -> JobResult:
    """Write paired trips to ``<output>/routes`` and the period's sorted counts to ``report``.

    If the routes are already saved, a restart resumes from the report step.
    """
    run = RestartableRun(spark, output, dock_events=dock_events, period=period.label)
    routes = run.step(
        "routes",
        ROUTE_TABLE,
        lambda: _build_paired_trips(spark, dock_events),
        [START_MONTH],
    )
    counts = count_routes(filter_by_period(routes, period))
    report = run.step(
        "report",
        RANKED_ROUTES_SCHEMA,
        lambda: rank_routes(counts).orderBy("route_rank"),
    )
    return finish_job("returns report", report, computed_steps=run.computed)
