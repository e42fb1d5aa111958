"""Parse and validate trip CSV files, assigning a reject reason to each invalid line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.functions.text import (
    csv_fields,
    csv_value,
    is_blank,
    is_decimal_number,
    may_contain_csv_value,
)
from dockroutes.functions.times import parse_slashed_time
from dockroutes.schemas import END, LOADED_TRIPS_SCHEMA, START
from dockroutes.sources.lines import read_text

# Zero-based positions of the fields to read. Files vary in column count and may lack headers.
FIELD_POSITIONS = {
    "seconds_text": 0,
    "start_text": 1,
    "start_station_id": 3,
    "start_station_name": 4,
    "end_station_id": 7,
    "end_station_name": 8,
    "user_id": 9,
}

# Reject reasons that indicate a malformed trip record rather than a non-data line.
MALFORMED_TRIP_REASONS = ("bad_timestamp", "missing_station")


def _with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator to block predicate pushdown.

    With ``withColumn``, Spark would push downstream filters below the projection and repeat the
    pattern matching for every column reference.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def parse_trip_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into trip columns and a ``reject_reason``, which is null for valid trips.

    Invalid lines are retained and never raise. Supports both batch and streaming DataFrames.
    """
    line, fields = F.col("line_text"), F.col("fields")
    field_cols = {
        name: csv_value(fields, position) for name, position in FIELD_POSITIONS.items()
    }
    first_field = F.col("seconds_text")
    start_text = field_cols.pop("start_text")
    reject_reason = (
        F.when(is_blank(line), "blank")
        .when(fields.isNull(), "bad_quoting")
        .when(
            first_field.isNull() | ~is_decimal_number(first_field), "non_numeric_lead"
        )
        .when(F.col("start_time").isNull(), "bad_timestamp")
        .when(F.col(START).isNull() | F.col(END).isNull(), "missing_station")
    )
    parsed_df = _with_columns_no_pushdown(
        lines_df, fields=csv_fields(line, max(FIELD_POSITIONS.values()) + 1)
    )
    parsed_df = parsed_df.withColumn("start_text", start_text)
    parsed_df = _with_columns_no_pushdown(
        parsed_df, start_time=parse_slashed_time(F.col("start_text"))
    )
    return (
        parsed_df.withColumns(field_cols)
        .withColumn("reject_reason", reject_reason)
        .drop("fields")
    )


def filter_parsed_data_rows(parsed_df: DataFrame) -> DataFrame:
    """Keep CSV records with a numeric first field, excluding headers, comments and blank lines."""
    reject_reason = F.col("reject_reason")
    return parsed_df.filter(
        reject_reason.isNull() | reject_reason.isin(*MALFORMED_TRIP_REASONS)
    )


def parse_valid_trips(lines_df: DataFrame) -> DataFrame:
    """Return one typed trip per valid line, keeping duplicates and dropping invalid lines."""
    parsed_df = parse_trip_lines(lines_df)
    return parsed_df.filter(F.col("reject_reason").isNull()).select(
        *LOADED_TRIPS_SCHEMA.names
    )


def read_trip_files(
    spark: SparkSession,
    path: str,
    line_sep: str | None = None,
    station_id: str | None = None,
) -> DataFrame:
    """Read trips from the CSV files at ``path``, optionally filtered by start or end station.

    Lines that cannot contain ``station_id`` are filtered out before parsing.
    """
    lines_df = read_text(spark, path, line_sep)
    if station_id is None:
        return parse_valid_trips(lines_df)
    trips_df = parse_valid_trips(
        lines_df.filter(may_contain_csv_value(F.col("line_text"), station_id))
    )
    return trips_df.filter((F.col(START) == station_id) | (F.col(END) == station_id))
