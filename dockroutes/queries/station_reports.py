"""Queries that run the file-to-file station jobs on the archived trip and request lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.plans import all_sources
from dockroutes.plans import station_reports as jobs
from dockroutes.plans.ingest import load_trip_lines
from dockroutes.queries.fleet import PAIR_DOCK_EVENTS_SQL
from dockroutes.queries.ingest import INGEST_TRIPS_CSV_SQL, LOAD_REQUESTS_SQL
from dockroutes.queries.standard import (
    COLD_SEASON,
    IN_SEASON_SQL,
    LATEST_DOCUMENTS_SQL,
    MOST_USED_SQL,
    ROUTE_SQL,
)
from dockroutes.results import JobResult
from dockroutes.schemas import LONG, TEXT, build_schema
from dockroutes.sources.lines import RESTORED_LINE_END, restore_files
from dockroutes.sources.request_files import read_station_request
from dockroutes.sources.tables import load_table, get_table_path
from dockroutes.storage import files
from dockroutes.storage.scratch import new_scratch_path, scratch_scope

TABLE_REPORTS = build_schema(
    job_name=TEXT,
    station_id=TEXT,
    far_station_id=TEXT,
    trip_count=LONG,
    station_rank=LONG,
    report_line=TEXT,
)
FIRST_REQUESTS_SQL = f"""(
    SELECT * FROM ({LOAD_REQUESTS_SQL}) WHERE load_status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY line_id) = 1
)"""


def _restore_request_files(spark: SparkSession, data_dir: str, job_name: str) -> str:
    lines = load_table(spark, data_dir, "request_lines").filter(
        F.col("job_name") == job_name
    )
    return restore_files(lines.orderBy("line_id"))


def _run_on_archive(
    spark: SparkSession, data_dir: str, job_name: str, job: Callable[..., JobResult]
) -> DataFrame:
    output_path = new_scratch_path(spark)
    with scratch_scope(spark):
        request_files = _restore_request_files(spark, data_dir, job_name)
        trip_files = restore_files(load_table(spark, data_dir, "trip_lines"))
        return job(
            spark, trip_files, request_files, output_path, line_end=RESTORED_LINE_END
        ).rows


def start_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank destinations by descending trip count for the first valid start-station request."""
    return _run_on_archive(spark, data_dir, "start", jobs.run_start_station_report)


START_STATION_REPORT_SQL = f"""
SELECT end_station_id, count(*) AS trip_count,
    row_number() OVER (ORDER BY count(*) DESC, end_station_id) AS station_rank,
    end_station_id || ': ' || count(*) AS report_line
FROM ({INGEST_TRIPS_CSV_SQL})
JOIN {FIRST_REQUESTS_SQL} ON job_name = 'start' AND start_station_id = station_id
    AND start_time BETWEEN time_start AND time_end
GROUP BY end_station_id
"""


def end_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten origins by trip count for the first valid end-station request."""
    return _run_on_archive(spark, data_dir, "end", jobs.run_end_station_report)


END_STATION_REPORT_SQL = f"""
SELECT start_station_id, count(*) AS trip_count,
    row_number() OVER (ORDER BY count(*) DESC, start_station_id) AS station_rank,
    start_station_id || ': ' || count(*) AS report_line
FROM ({INGEST_TRIPS_CSV_SQL})
JOIN {FIRST_REQUESTS_SQL} ON job_name = 'end' AND end_station_id = station_id
    AND start_time BETWEEN time_start AND time_end
GROUP BY start_station_id
QUALIFY station_rank <= 10
"""


def arrivals_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per end station in the first valid start request's period (bounds exclusive)."""
    return _run_on_archive(spark, data_dir, "start", jobs.run_arrivals_report)


ARRIVALS_IN_RANGE_SQL = f"""
SELECT end_station_id, count(*) AS trip_count, end_station_id || ': ' || count(*) AS report_line
FROM ({INGEST_TRIPS_CSV_SQL})
JOIN {FIRST_REQUESTS_SQL} ON job_name = 'start'
    AND start_time > time_start AND start_time < time_end
GROUP BY end_station_id
"""


def station_reports_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run reports for the first valid start and end requests against the loaded trip table."""
    output_path = new_scratch_path(spark)
    results = files.create_empty_df(spark, TABLE_REPORTS)
    load_result = load_trip_lines(
        load_table(spark, data_dir, "trip_lines"), output_path
    )
    table_path = f"{output_path}/lines/outcome=loaded"
    for job_name in jobs.STATION_REPORTS:
        with scratch_scope(spark):
            request_files = _restore_request_files(spark, data_dir, job_name)
            request, _ = read_station_request(spark, request_files, RESTORED_LINE_END)
        if request and load_result.metrics["loaded_lines"]:
            station_id = request.station_id
            period = request.period
            report = jobs.run_table_report(
                spark,
                table_path,
                job_name,
                station_id,
                period,
                f"{output_path}/{job_name}",
            )
            results = results.union(
                report.rows.select(F.lit(job_name), F.lit(station_id), "*")
            )
    return results


STATION_REPORTS_FROM_TABLE_SQL = f"""
SELECT job_name, station_id,
    if(job_name = 'start', end_station_id, start_station_id) AS far_station_id,
    count(*) AS trip_count,
    row_number() OVER (PARTITION BY job_name ORDER BY count(*) DESC, far_station_id)
        AS station_rank,
    far_station_id || ': ' || count(*) AS report_line
FROM ({INGEST_TRIPS_CSV_SQL})
JOIN {FIRST_REQUESTS_SQL} ON start_time BETWEEN time_start AND time_end
    AND station_id = CASE job_name WHEN 'start' THEN start_station_id
        WHEN 'end' THEN end_station_id END
GROUP BY job_name, station_id, far_station_id
"""


def all_sources_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cold-season routes across trips, trip files, user documents and dock events."""
    paths = {
        name: get_table_path(data_dir, name)
        for name in ("trips", "user_docs", "dock_events")
    }
    output_path = new_scratch_path(spark)
    with scratch_scope(spark):
        trip_files = restore_files(load_table(spark, data_dir, "trip_lines"))
        return all_sources.run_all_sources_report(
            spark,
            COLD_SEASON,
            output_path,
            trip_files=trip_files,
            line_end=RESTORED_LINE_END,
            **paths,
        ).rows


ALL_SOURCES_ROUTE_REPORT_SQL = f"""
WITH rides AS (
    SELECT 'table' AS source, start_time, {ROUTE_SQL} FROM trips
    UNION ALL SELECT 'file', start_time, {ROUTE_SQL} FROM ({INGEST_TRIPS_CSV_SQL})
    UNION ALL SELECT 'document', entry.start_time, entry.start_station_id, entry.end_station_id
        FROM (SELECT unnest(routes) AS entry FROM {LATEST_DOCUMENTS_SQL})
    UNION ALL SELECT 'dock', start_time, {ROUTE_SQL} FROM ({PAIR_DOCK_EVENTS_SQL})
), counts AS (
    SELECT {ROUTE_SQL},
        count(*) FILTER (source = 'table') AS table_count,
        count(*) FILTER (source = 'file') AS file_count,
        count(*) FILTER (source = 'document') AS document_count,
        count(*) FILTER (source = 'dock') AS dock_count,
        count(*) AS trip_count
    FROM rides
    WHERE {IN_SEASON_SQL} AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER ({MOST_USED_SQL}) AS route_rank FROM counts
"""
