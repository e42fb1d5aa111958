"""Station report jobs that read trip CSV files and a request file and write a text report.

Each job writes ``station: count`` lines to ``<output>/report``, sorted by descending count, and the
same rows as Parquet to ``<output>/counts``. A rerun overwrites both. The request is validated
before any trips are read; if no line is a well-formed request, the report is empty.
"""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dockroutes.operators import reports
from dockroutes.operators.counts import with_report_line
from dockroutes.operators.ranking import DEFAULT_TOP_N, sort_by_count
from dockroutes.periods import Period
from dockroutes.results import JobResult, finish_job
from dockroutes.schemas import END, LOADED_TRIPS_SCHEMA, START
from dockroutes.sources.request_files import StationRequest, read_station_request
from dockroutes.sources.tables import read_table
from dockroutes.sources.trip_files import read_trip_files
from dockroutes.storage import files

EMPTY_REQUEST = StationRequest("", Period(datetime.max, datetime.min))
# Maps each request kind to its report function and the station column the report groups by.
STATION_REPORTS = {
    "start": (reports.destinations, END),
    "end": (reports.origins, START),
}


def save_text_report(counts: DataFrame, key: str, output: str) -> DataFrame:
    """Write counts as a table and as sorted report lines, and return them with ``report_line``."""
    saved_counts = files.save_table(with_report_line(counts, key), f"{output}/counts")
    files.save_lines(
        sort_by_count(saved_counts, [key]), "report_line", f"{output}/report"
    )
    return saved_counts


def _read_inputs(
    spark: SparkSession,
    trip_files: str,
    request_file: str,
    line_end: str | None,
    by_station: bool,
) -> tuple[DataFrame, StationRequest, dict[str, Any]]:
    request, line_counts = read_station_request(spark, request_file, line_end)
    metrics = {"request_found": request is not None, **line_counts}
    if request is None:
        return files.create_empty_df(spark, LOADED_TRIPS_SCHEMA), EMPTY_REQUEST, metrics
    station_id = request.station_id if by_station else None
    return read_trip_files(spark, trip_files, line_end, station_id), request, metrics


def run_start_station_report(
    spark: SparkSession,
    trip_files: str,
    request_file: str,
    output: str,
    length: int | None = None,
    line_end: str | None = None,
) -> JobResult:
    """Report trip counts by destination for the requested start station and period."""
    files.require_output(output)
    trips_df, request, metrics = _read_inputs(
        spark, trip_files, request_file, line_end, by_station=True
    )
    counts = reports.destinations(trips_df, request.station_id, request.period, length)
    return finish_job(
        "start station report", save_text_report(counts, END, output), **metrics
    )


def run_end_station_report(
    spark: SparkSession,
    trip_files: str,
    request_file: str,
    output: str,
    length: int | None = DEFAULT_TOP_N,
    line_end: str | None = None,
) -> JobResult:
    """Report the top origins by trip count for the requested end station and period."""
    files.require_output(output)
    trips_df, request, metrics = _read_inputs(
        spark, trip_files, request_file, line_end, by_station=True
    )
    counts = reports.origins(trips_df, request.station_id, request.period, length)
    return finish_job(
        "end station report", save_text_report(counts, START, output), **metrics
    )


def run_arrivals_report(
    spark: SparkSession,
    trip_files: str,
    request_file: str,
    output: str,
    line_end: str | None = None,
) -> JobResult:
    """Report trip counts per end station for the requested period, with exclusive bounds.

    The station in the request is ignored.
    """
    files.require_output(output)
    trips_df, request, metrics = _read_inputs(
        spark, trip_files, request_file, line_end, by_station=False
    )
    counts = reports.count_arrivals(trips_df, request.period)
    return finish_job(
        "arrivals report", save_text_report(counts, END, output), **metrics
    )


def run_table_report(
    spark: SparkSession,
    trips: str,
    kind: str,
    station_id: str,
    period: Period,
    output: str,
    length: int | None = None,
) -> JobResult:
    """Report on one start or end station from a saved route table instead of the trip files.

    If the table is partitioned by month, only the partitions that overlap the period are read.
    """
    files.require_output(output)
    if kind not in STATION_REPORTS or not station_id:
        raise ValueError(
            f"A request needs a station and a kind out of {list(STATION_REPORTS)}"
        )
    build_report, group_column = STATION_REPORTS[kind]
    trips_df = read_table(spark, trips, "trips", for_period=period)
    counts = build_report(trips_df, station_id, period, length)
    return finish_job(
        f"{kind} station report", save_text_report(counts, group_column, output)
    )
