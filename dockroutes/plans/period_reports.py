"""Jobs that report on all trips in a given period."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.operators.counts import rollup_counts, count_routes
from dockroutes.operators.documents import build_chart_documents
from dockroutes.operators.filters import filter_not_null, filter_by_period
from dockroutes.operators.ranking import (
    DEFAULT_TOP_N,
    rank_per_station,
    rank_routes,
    validate_length,
    top_overall,
)
from dockroutes.operators.reports import get_top_routes
from dockroutes.periods import Period
from dockroutes.results import JobResult, finish_job
from dockroutes.schemas import END, LONG, ROUTE, START, TEXT, build_schema
from dockroutes.sources.tables import read_table
from dockroutes.storage import files
from dockroutes.storage.steps import RestartableRun

USER_COUNTS_SCHEMA = build_schema(
    user_id=TEXT, start_station_id=TEXT, end_station_id=TEXT, trip_count=LONG
)
REPORT_SCHEMA = build_schema(
    subject_id=TEXT,
    start_station_id=TEXT,
    end_station_id=TEXT,
    trip_count=LONG,
    route_rank=LONG,
)


def run_top_routes_report(
    spark: SparkSession,
    trips: str,
    period: Period,
    output: str,
    length: int = DEFAULT_TOP_N,
) -> JobResult:
    """Write the top routes for a period to ``<output>/report``."""
    files.require_output(output)
    report = get_top_routes(
        read_table(spark, trips, "trips", for_period=period), period, length
    )
    return finish_job("top routes report", files.save_table(report, f"{output}/report"))


def run_period_reports(
    spark: SparkSession,
    trips: str,
    period: Period,
    output: str,
    length: int = DEFAULT_TOP_N,
) -> JobResult:
    """Write the ``start``, ``end``, ``user`` and ``overall`` reports to separate directories.

    Trips are read once and aggregated into ``<output>/counts``. All four reports derive from those
    counts, so they stay consistent even if new trips arrive before a restart. A restart runs only
    the unfinished steps.
    """
    run = RestartableRun(
        spark, output, trips=trips, period=period.label, length=validate_length(length)
    )

    def compute_user_counts() -> DataFrame:
        trips_df = read_table(spark, trips, "trips", "user_id", for_period=period)
        return count_routes(filter_by_period(trips_df, period), "user_id")

    user_counts = run.step("counts", USER_COUNTS_SCHEMA, compute_user_counts)
    route_counts = rollup_counts(user_counts, *ROUTE)

    def run_report(
        name: str, subject_id: Column, rank_fn: partial[DataFrame]
    ) -> DataFrame:
        report = run.step(
            name, REPORT_SCHEMA, lambda: rank_fn().withColumn("subject_id", subject_id)
        )
        return report.select(F.lit(name).alias("report_name"), "*")

    start_report = run_report(
        "start", F.col(START), partial(rank_per_station, route_counts, START)
    )
    end_report = run_report(
        "end", F.col(END), partial(rank_per_station, route_counts, END)
    )
    known_user_counts = filter_not_null(user_counts, "user_id")
    user_report = run_report(
        "user", F.col("user_id"), partial(rank_routes, known_user_counts, ["user_id"])
    )
    overall_report = run_report(
        "overall", F.lit("all"), partial(top_overall, route_counts, length)
    )
    reports = (
        start_report.unionByName(end_report)
        .unionByName(user_report)
        .unionByName(overall_report)
    )
    return finish_job("period reports", reports, computed_steps=run.computed)


def export_charts(
    spark: SparkSession, trips: str, stations: str, period: Period, output: str
) -> JobResult:
    """Write one JSON document per chart, with its bars sorted, to ``<output>/charts``."""
    files.require_output(output)
    trips_df = filter_by_period(
        read_table(spark, trips, "trips", for_period=period), period
    )
    charts = build_chart_documents(trips_df, read_table(spark, stations, "stations"))
    return finish_job("chart export", files.save_documents(charts, f"{output}/charts"))
