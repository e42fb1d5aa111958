"""Parse request files: ``station,timeStart,timeEnd``, with no quoting or trimming."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.functions.text import is_blank
from dockroutes.functions.times import parse_packed_time
from dockroutes.periods import Period
from dockroutes.sources.lines import FILE_ORDER, read_lines

REQUEST_FIELDS = ("station_id", "time_start", "time_end")


@dataclass(frozen=True)
class StationRequest:
    """A station and a period to report on."""

    station_id: str
    period: Period


def parse_request_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into a ``load_status`` and typed request columns, null unless ``ok``.

    The other statuses are ``blank``, ``missing_station`` and ``bad_bound``. Extra fields are
    ignored, and reversed bounds are not an error.
    """
    fields = F.split("line_text", ",")
    station_id = F.get(fields, 0)
    time_start = F.col("time_start")
    time_end = F.col("time_end")
    status = (
        F.when(is_blank(F.col("line_text")), "blank")
        .when(station_id == "", "missing_station")
        .when(time_start.isNull() | time_end.isNull(), "bad_bound")
        .otherwise("ok")
    )
    parsed_cols = {
        "station_id": station_id,
        "time_start": parse_packed_time(F.get(fields, 1)),
        "time_end": parse_packed_time(F.get(fields, 2)),
    }
    validated_cols = {
        name: F.when(F.col("load_status") == "ok", F.col(name)) for name in parsed_cols
    }
    return (
        lines_df.withColumns(parsed_cols)
        .withColumn("load_status", status)
        .withColumns(validated_cols)
    )


def read_station_request(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> tuple[StationRequest | None, dict[str, int]]:
    """Return the first valid request at ``path`` (or None) and blank and malformed line counts."""
    status = F.col("load_status")
    summary = (
        parse_request_lines(read_lines(spark, path, line_sep))
        .agg(
            F.min(F.when(status == "ok", F.struct(*FILE_ORDER, *REQUEST_FIELDS))).alias(
                "first"
            ),
            F.count_if(status == "blank").alias("blank_request_lines"),
            F.count_if(~status.isin("ok", "blank")).alias("malformed_request_lines"),
        )
        .first()
        .asDict()
    )
    first_valid = summary.pop("first")
    if first_valid is None:
        return None, summary
    return (
        StationRequest(
            first_valid.station_id, Period(first_valid.time_start, first_valid.time_end)
        ),
        summary,
    )


def request_parameters(lines_df: DataFrame) -> DataFrame:
    """Explode request lines into one row per field, keyed by its parameter name for ``job_name``.

    Fields are not validated. Trailing empty fields are dropped, so a line containing only commas
    produces no rows, while an empty line produces one empty field.
    """
    line = F.col("line_text")
    position = F.col("field_no")
    trimmed_line = F.rtrim(line, F.lit(","))
    # The first three fields have parameter names; the rest are keyed by position.
    field_key = (
        F.when((position == 0) & (F.col("job_name") == "end"), "endStation")
        .when(position == 0, "startStation")
        .when(position == 1, "timeStart")
        .when(position == 2, "timeEnd")
        .otherwise(position.cast("string"))
    )
    return (
        lines_df.filter((trimmed_line != "") | (line == ""))
        .select(
            "*",
            F.posexplode(F.split(trimmed_line, ",")).alias("field_no", "field_value"),
        )
        .select(
            "line_id",
            position.cast("long"),
            field_key.alias("field_key"),
            "field_value",
        )
    )
