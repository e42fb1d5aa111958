"""CLI with one subcommand per batch job, plus ``stream``, ``query`` and ``queries``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from dockroutes.periods import Period
from dockroutes.plans import (
    all_sources,
    ingest,
    period_reports,
    returns,
    route_keys,
    station_reports,
    top_lists,
    upkeep,
    user_documents,
    user_reports,
)
from dockroutes.queries.catalog import QUERIES
from dockroutes.results import JobResult, finish_job
from dockroutes.session import build_session
from dockroutes.sources.lines import stream_lines
from dockroutes.sources.tables import read_table, stream_table
from dockroutes.storage import files
from dockroutes.storage.table import IncompleteTableError
from dockroutes.storage.top_lists import STATION_COLUMN_BY_KIND, IncompleteStoreError
from dockroutes.streaming import docks, trips
from dockroutes.streaming.job import StreamClosedError

# Maps each stream name to its job class and input table.
STREAMS = {
    "capture": (trips.TripIngestionJob, "trip_lines"),
    "unique-trips": (trips.TripDeduplicationJob, "trips"),
    "route-totals": (trips.RouteTotalsJob, "trips"),
    "top-routes": (trips.TopRoutesJob, "trips"),
    "standing-requests": (trips.StationRequestsJob, "trips"),
    "trending-routes": (trips.TrendingRoutesJob, "trips"),
    "pairing": (docks.EventPairingJob, "dock_events"),
    "board-status": (docks.BoardStatusJob, "dock_events"),
    "hourly-flow": (docks.HourlyStationFlowJob, "dock_events"),
    "overdue-alerts": (docks.OverdueAlertsJob, "dock_events"),
    "user-sessions": (docks.UserSessionsJob, "dock_events"),
}


def run_stream(
    spark: SparkSession,
    stream: str,
    inbox: str,
    output: str,
    requests: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    close: bool = False,
) -> JobResult:
    """Run a streaming job on the files in an inbox directory."""
    job_class, table_name = STREAMS[stream]
    if (job_class is trips.StationRequestsJob) != bool(requests):
        raise ValueError(
            "A requests table is needed for standing-requests, and only for that"
        )
    if (
        files_per_batch
        and issubclass(job_class, docks.WatermarkedEventsJob)
        and job_class.settles
    ):
        raise ValueError(
            f"{stream} takes no --files-per-batch: one file would settle the hours of the others"
        )
    static_tables = [read_table(spark, requests, "requests")] if requests else []
    job = job_class(spark, output, *static_tables)
    if table_name == "trip_lines":
        source = stream_lines(spark, inbox, files_per_batch=files_per_batch)
    else:
        source = stream_table(spark, inbox, table_name, files_per_batch)
    if every:
        job.start(source, every).awaitTermination()
    elif not (close and job.is_closed()):
        job.catch_up(source)
    if close:
        job.close()
    return job.result()


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> JobResult:
    """Run a predefined query on a data directory; optionally save to ``<output>/<name>``."""
    result_df = QUERIES[name](spark, data_dir)
    return finish_job(
        name, files.save_table(result_df, f"{output}/{name}") if output else result_df
    )


# Each command's options are derived from its function's parameters after the SparkSession.
COMMANDS: dict[str, Callable[..., JobResult]] = {
    "start-report": station_reports.run_start_station_report,
    "end-report": station_reports.run_end_station_report,
    "arrivals-report": station_reports.run_arrivals_report,
    "table-report": station_reports.run_table_report,
    "all-sources-report": all_sources.run_all_sources_report,
    "top-routes": period_reports.run_top_routes_report,
    "period-reports": period_reports.run_period_reports,
    "charts": period_reports.export_charts,
    "user-report": user_reports.run_user_report,
    "all-users-report": user_reports.run_all_users_report,
    "user-documents": user_reports.run_user_document_report,
    "update-documents": user_documents.update_user_documents,
    "fetch-document": user_documents.fetch_user_document,
    "trips-by-user": user_reports.store_trips_by_user,
    "user-trips": user_reports.fetch_user_trips,
    "load-trips": ingest.load_trip_files,
    "load-requests": ingest.load_request_files,
    "audit-trips": ingest.audit_trip_files,
    "pair-events": returns.save_paired_trips,
    "returns-report": returns.run_returns_report,
    "route-key-counts": route_keys.save_keyed_route_counts,
    "store-lists": top_lists.store_monthly_lists,
    "refresh-lists": top_lists.refresh_monthly_lists,
    "merge-lists": top_lists.merge_monthly_lists,
    "requested-lists": top_lists.store_requested_lists,
    "fill-and-merge": top_lists.fill_and_merge_lists,
    "daily-counts": upkeep.update_daily_counts,
    "update-register": upkeep.update_register,
    "rider-summaries": upkeep.store_rider_summaries,
    "stream": run_stream,
    "query": run_query,
}

TIME = {"type": datetime.fromisoformat, "metavar": "TIME"}
OPTIONS: dict[str, dict[str, Any]] = {
    "trip_files": {"help": "trip CSV file, folder or pattern"},
    "request_file": {"help": "file with a line station,yyyyMMddHHmmss,yyyyMMddHHmmss"},
    "request_files": {"help": "request file, folder or pattern"},
    "line_end": {"help": "the only line end to accept, instead of LF, CRLF and CR"},
    "trips": {"help": "Parquet table of trips"},
    "stations": {"help": "Parquet table of stations"},
    "requests": {"help": "Parquet table of requests"},
    "user_docs": {"help": "Parquet table of user documents"},
    "dock_events": {"help": "Parquet table of dock events"},
    "data_dir": {"help": "folder that holds the input tables as <table>.parquet"},
    "inbox": {"help": "folder in which input files arrive"},
    "output": {"help": "folder below which the job writes"},
    "store": {"help": "folder of the stored lists or trips"},
    "period": {
        **TIME,
        "nargs": 2,
        "help": "first and last start time; a bare date is its 00:00",
    },
    "time_start": {**TIME, "help": "first start time"},
    "time_end": {**TIME, "help": "last start time"},
    "saved_before": {**TIME, "help": "count only trips saved before this time"},
    "saved_since": {**TIME, "help": "take in the trips saved at or after this time"},
    "open_month": {
        "type": date.fromisoformat,
        "help": "a day of the month still in progress",
    },
    "user_id": {"help": "the user to report on"},
    "station_id": {"help": "the station to report on"},
    "length": {"type": int, "help": "length of a list"},
    "kind": {
        "choices": list(STATION_COLUMN_BY_KIND),
        "help": "the end of a route to list or report by",
    },
    "strict": {"action": "store_true", "help": "fail on a damaged line"},
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "files_per_batch": {
        "type": int,
        "help": "work a backlog off in batches of this many files",
    },
    "close": {
        "action": "store_true",
        "help": "no more input will come: settle what is waiting",
    },
    "stream": {"choices": list(STREAMS)},
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "see the queries command",
    },
}
POSITIONAL = ("stream", "name")
# Errors caused by user input, which are reported without a traceback.
USER_ERRORS = (
    ValueError,
    FileExistsError,
    FileNotFoundError,
    IncompleteStoreError,
    StreamClosedError,
    IncompleteTableError,
    AnalysisException,
)


class StoreOnce(argparse.Action):
    """Argparse action that rejects a repeated option instead of overwriting its value."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if hasattr(namespace, self.dest):
            parser.error(f"{option_string} has several values")
        setattr(namespace, self.dest, values)


def _get_doc_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "dockroutes", description="Route analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(function),
            description=inspect.getdoc(function).replace("``", ""),
            argument_default=argparse.SUPPRESS,
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            settings = OPTIONS[parameter.name]
            if parameter.name in POSITIONAL:
                subparser.add_argument(parameter.name, **settings)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, **{"action": StoreOnce, **settings}
                )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result, followed by its metrics as JSON."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        print(
            "\n".join(
                f"{name:30}{_get_doc_summary(query)}" for name, query in QUERIES.items()
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dockroutes").setLevel(logging.INFO)
    num_rows = options.pop("show")
    try:
        if "period" in options:
            options["period"] = Period(*options["period"])
        result = COMMANDS[command](
            SparkSession.getActiveSession() or build_session(), **options
        )
    except USER_ERRORS as exc:
        raise SystemExit(f"dockroutes {command}: {exc}") from exc
    if num_rows:
        result.rows.show(num_rows, truncate=40)
    print(json.dumps(result.metrics))
