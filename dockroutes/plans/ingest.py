"""Jobs that ingest raw trip and request lines into typed tables and audit the trip files.

Each takes a DataFrame of lines: either the output of :func:`dockroutes.sources.lines.read_lines` or
an archive with the same ``line_id``, ``file_name`` and ``line_text`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dockroutes.operators.filters import with_start_month
from dockroutes.results import JobResult, finish_job
from dockroutes.schemas import (
    DATE,
    LOADED_TRIPS_SCHEMA,
    LONG,
    START_MONTH,
    TEXT,
    extend_schema,
    build_schema,
)
from dockroutes.sources.lines import read_lines
from dockroutes.sources.request_files import parse_request_lines
from dockroutes.sources.trip_files import MALFORMED_TRIP_REASONS, parse_trip_lines
from dockroutes.storage import files

REJECTED_LINES_SCHEMA = build_schema(
    line_id=LONG, file_name=TEXT, line_text=TEXT, reject_reason=TEXT
)


class MalformedInputError(ValueError):
    """Raised when a load encounters a malformed line in strict mode."""


def _raise_on_malformed_lines(
    lines: DataFrame, is_malformed: Column, reason_col: str
) -> None:
    malformed_row = (
        lines.filter(is_malformed).select(reason_col, "file_name", "line_text").first()
    )
    if malformed_row:
        reason, file_name, line = malformed_row
        raise MalformedInputError(f"{reason} in {file_name}: {line!r}")


def read_loaded_trips(spark: SparkSession, output: str) -> DataFrame:
    """Read the typed trips loaded under ``output``, partitioned by ``start_month``."""
    schema = extend_schema(LOADED_TRIPS_SCHEMA, start_month=DATE)
    return files.read_parquet_if_exists(spark, f"{output}/lines/outcome=loaded", schema)


def read_rejected_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines quarantined under ``output``, with their reject reasons."""
    return files.read_parquet_if_exists(
        spark, f"{output}/lines/outcome=rejected", REJECTED_LINES_SCHEMA
    )


def load_trip_lines(lines: DataFrame, output: str, strict: bool = False) -> JobResult:
    """Write valid lines to the typed trip table and quarantine the rest with a reject reason.

    Both outputs are partitions of one write, so lines are parsed once and a rerun overwrites both.
    Strict mode fails before writing if a data row has an invalid timestamp or a missing station.
    """
    files.require_output(output)
    parsed = parse_trip_lines(lines)
    reason = F.col("reject_reason")
    if strict:
        _raise_on_malformed_lines(
            parsed, reason.isin(*MALFORMED_TRIP_REASONS), "reject_reason"
        )

    is_valid = reason.isNull()
    observation = Observation()
    classified_lines = parsed.select(
        F.when(is_valid, "loaded").otherwise("rejected").alias("outcome"),
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in LOADED_TRIPS_SCHEMA.names
        ),
        *(
            F.when(~is_valid, F.col(name)).alias(name)
            for name in REJECTED_LINES_SCHEMA.names
        ),
    )
    observed = with_start_month(classified_lines).observe(
        observation,
        F.count_if(is_valid).alias("loaded_lines"),
        F.count(reason).alias("rejected_lines"),
    )
    files.write_table(observed, f"{output}/lines", ["outcome", START_MONTH])
    return finish_job(
        "trip load", read_loaded_trips(lines.sparkSession, output), **observation.get
    )


def load_trip_files(
    spark: SparkSession,
    trip_files: str,
    output: str,
    strict: bool = False,
    line_end: str | None = None,
) -> JobResult:
    """Load trip CSV files into a typed table and quarantine rejected lines."""
    return load_trip_lines(read_lines(spark, trip_files, line_end), output, strict)


def load_request_lines(
    lines: DataFrame, output: str, strict: bool = False
) -> JobResult:
    """Write valid requests to ``<output>/requests`` and return every line with its load status.

    Strict mode fails before writing if any non-blank line is malformed.
    """
    files.require_output(output)
    parsed = parse_request_lines(lines)
    status = F.col("load_status")
    is_malformed = ~status.isin("ok", "blank")
    if strict:
        _raise_on_malformed_lines(parsed, is_malformed, "load_status")

    observation = Observation()
    observed = parsed.observe(
        observation,
        F.count_if(status == "ok").alias("loaded_lines"),
        F.count_if(status == "blank").alias("blank_lines"),
        F.count_if(is_malformed).alias("malformed_lines"),
    )
    requests = observed.filter(status == "ok").drop("line_text", "load_status")
    files.write_table(requests, f"{output}/requests")
    return finish_job("request load", parsed, **observation.get)


def load_request_files(
    spark: SparkSession, request_files: str, output: str, strict: bool = False
) -> JobResult:
    """Load request files into a typed table and flag the malformed lines."""
    return load_request_lines(read_lines(spark, request_files), output, strict)


def audit_trip_lines(lines: DataFrame, output: str) -> JobResult:
    """Write each file's line, blank line, trip and duplicate counts and its time range.

    Identical lines are aggregated first, which distributes even the largest file across all tasks.
    """
    files.require_output(output)
    line_counts = lines.groupBy("file_name", "line_text").agg(
        F.count("*").alias("copies")
    )
    reason = F.col("reject_reason")
    occurrences = F.col("copies")
    trip_start = F.when(reason.isNull(), F.col("start_time"))
    audit = (
        parse_trip_lines(line_counts)
        .groupBy("file_name")
        .agg(
            F.sum(occurrences).alias("line_count"),
            F.sum(F.when(reason == "blank", occurrences).otherwise(0)).alias(
                "blank_count"
            ),
            F.sum(F.when(reason.isNull(), occurrences).otherwise(0)).alias(
                "trip_count"
            ),
            F.sum(F.when(reason.isNull(), occurrences - 1).otherwise(0)).alias(
                "repeat_count"
            ),
            F.min(trip_start).alias("first_start"),
            F.max(trip_start).alias("last_start"),
            F.max(F.length("line_text")).cast("long").alias("max_length"),
        )
    )
    observation = Observation()
    audit = audit.observe(
        observation, F.zeroifnull(F.sum("blank_count")).alias("blank_lines")
    )
    return finish_job(
        "trip file audit", files.save_table(audit, f"{output}/audit"), **observation.get
    )


def audit_trip_files(spark: SparkSession, trip_files: str, output: str) -> JobResult:
    """Audit trip CSV files without loading them."""
    return audit_trip_lines(read_lines(spark, trip_files), output)
