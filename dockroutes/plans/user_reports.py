"""Jobs that build user reports and the serving tables for user pages."""

from __future__ import annotations

import math
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from dockroutes.operators.documents import nest_routes
from dockroutes.operators.filters import filter_not_null
from dockroutes.operators.reports import USER_ROUTES_SCHEMA, build_user_route_report
from dockroutes.operators.riders import count_latest_document_routes
from dockroutes.periods import Period
from dockroutes.results import JobResult, finish_job
from dockroutes.schemas import LONG, TEXT, TIME, build_schema
from dockroutes.sources.tables import read_table
from dockroutes.storage import files
from dockroutes.storage.table import DEFAULT_BUCKETS, BucketedTable

USER_TRIPS_SCHEMA = build_schema(
    user_id=TEXT,
    trip_id=LONG,
    start_time=TIME,
    start_station_id=TEXT,
    end_station_id=TEXT,
)
INPUT_BYTES_PER_BUCKET = 4 * 2**30

Value = TypeVar("Value")


def resolve_scalar_param(
    name: str, parameter: Value | list[Value] | DataFrame
) -> Value | None:
    """Resolve a scalar, list or DataFrame to one value, or None for an empty list or DataFrame."""
    if isinstance(parameter, DataFrame):
        parameter = [value for row in parameter.take(2) for value in row]
    if not isinstance(parameter, list | tuple | set):
        return parameter
    if len(parameter) > 1:
        raise ValueError(f"The parameter {name} has several values")
    return next(iter(parameter), None)


def estimate_num_buckets(spark: SparkSession, trips: str) -> int:
    required_buckets = math.ceil(
        files.get_size_in_bytes(spark, trips) / INPUT_BYTES_PER_BUCKET
    )
    return max(DEFAULT_BUCKETS, required_buckets)


def get_user_report_table(
    spark: SparkSession, output: str, period: Period, buckets: int = DEFAULT_BUCKETS
) -> BucketedTable:
    """Return the table that :func:`run_all_users_report` writes for a period."""
    return BucketedTable(
        spark, f"{output}/{period.label}", USER_ROUTES_SCHEMA, "user_id", buckets
    )


def get_user_trip_table(
    spark: SparkSession, output: str, buckets: int = DEFAULT_BUCKETS
) -> BucketedTable:
    """Return the table that :func:`store_trips_by_user` writes."""
    return BucketedTable(spark, output, USER_TRIPS_SCHEMA, "user_id", buckets)


def run_user_report(
    spark: SparkSession,
    trips: str,
    user_id: str | DataFrame,
    time_start: datetime | DataFrame,
    time_end: datetime | DataFrame,
    output: str,
) -> JobResult:
    """Write one user's route counts for a period, with station names, to ``<output>/report``.

    The user ID and time bounds may each be passed as a single-value DataFrame. Multiple values
    raise ValueError; a missing value produces an empty report.
    """
    files.require_output(output)
    resolved_user_id = resolve_scalar_param("user_id", user_id)
    bounds = resolve_scalar_param("time_start", time_start), resolve_scalar_param(
        "time_end", time_end
    )
    if resolved_user_id is None or None in bounds:
        report = files.create_empty_df(spark, USER_ROUTES_SCHEMA)
    else:
        report = build_user_route_report(
            read_table(spark, trips, "trips", "user_id"),
            Period(*bounds),
            resolved_user_id,
        )
    return finish_job("user report", files.save_table(report, f"{output}/report"))


def run_all_users_report(
    spark: SparkSession, trips: str, period: Period, output: str
) -> JobResult:
    """Write every user's route counts, with station names, to a table bucketed by user.

    Only this period's table is overwritten.
    """
    files.require_output(output)
    table = get_user_report_table(
        spark, output, period, estimate_num_buckets(spark, trips)
    )
    table.overwrite(
        build_user_route_report(read_table(spark, trips, "trips", "user_id"), period)
    )
    return finish_job("all users report", table.read(), buckets=table.buckets)


def store_trips_by_user(spark: SparkSession, trips: str, output: str) -> JobResult:
    """Write trips with a non-null ``user_id``, bucketed by user so lookups avoid a full scan."""
    files.require_output(output)
    table = get_user_trip_table(spark, output, estimate_num_buckets(spark, trips))
    table.overwrite(
        filter_not_null(read_table(spark, trips, "trips", "user_id"), "user_id")
    )
    return finish_job("trips by user", table.read(), buckets=table.buckets)


def fetch_user_trips(spark: SparkSession, store: str, user_id: str) -> JobResult:
    """Fetch one user's trips from the trip table bucketed by user."""
    table = get_user_trip_table(spark, store)
    if not table.exists():
        raise FileNotFoundError(f"No trips have been saved in {store}")
    return finish_job("user trips", table.fetch_one(user_id))


def run_user_document_report(
    spark: SparkSession, user_docs: str, period: Period, output: str
) -> JobResult:
    """Count the routes in each user's latest document, and save one JSON result per user."""
    files.require_output(output)
    counts = count_latest_document_routes(
        read_table(spark, user_docs, "user_docs"), period
    )
    documents = nest_routes(counts, ["user_id", "doc_id"], "routes")
    return finish_job(
        "user document report", files.save_documents(documents, f"{output}/documents")
    )
