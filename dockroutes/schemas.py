"""Column names and table schemas shared across the library.

Station, user and board IDs are opaque strings and are never trimmed, case-folded or cast.
Timestamps are wall-clock values without a time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

START = "start_station_id"
END = "end_station_id"
ROUTE = (START, END)
# Partition column for trip tables partitioned by month: the first day of start_time's month.
START_MONTH = "start_month"

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a new schema with the given fields appended."""
    return StructType([*schema, *build_schema(**fields)])


TRIPS_SCHEMA = build_schema(
    trip_id=LONG,
    user_id=TEXT,
    board_id=TEXT,
    start_time=TIME,
    end_time=TIME,
    start_station_id=TEXT,
    start_station_name=TEXT,
    end_station_id=TEXT,
    end_station_name=TEXT,
    saved_at=TIME,
)
TRIP_LINES_SCHEMA = build_schema(line_id=LONG, file_name=TEXT, line_text=TEXT)
DOCK_EVENTS_SCHEMA = build_schema(
    event_id=LONG,
    board_id=TEXT,
    user_id=TEXT,
    event_time=TIME,
    kind=TEXT,
    station_id=TEXT,
    received_at=TIME,
)
USER_DOCS_SCHEMA = build_schema(
    doc_id=LONG,
    user_id=TEXT,
    updated_at=TIME,
    routes=ArrayType(
        build_schema(start_time=TIME, start_station_id=TEXT, end_station_id=TEXT)
    ),
)
REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    job_name=TEXT,
    station_id=TEXT,
    user_id=TEXT,
    time_start=TIME,
    time_end=TIME,
)
REQUEST_LINES_SCHEMA = build_schema(
    line_id=LONG, file_name=TEXT, job_name=TEXT, line_text=TEXT
)
STATIONS_SCHEMA = build_schema(
    station_id=TEXT, station_name=TEXT, district=TEXT, latitude=DOUBLE, longitude=DOUBLE
)
REPORT_PERIODS_SCHEMA = build_schema(
    period_id=LONG, period_name=TEXT, period_kind=TEXT, time_start=TIME, time_end=TIME
)

INPUT_SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "trip_lines": TRIP_LINES_SCHEMA,
    "dock_events": DOCK_EVENTS_SCHEMA,
    "user_docs": USER_DOCS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "request_lines": REQUEST_LINES_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "report_periods": REPORT_PERIODS_SCHEMA,
}

LOADED_TRIPS_SCHEMA = build_schema(
    start_time=TIME,
    start_station_id=TEXT,
    start_station_name=TEXT,
    end_station_id=TEXT,
    end_station_name=TEXT,
    user_id=TEXT,
)
PAIRED_TRIPS_SCHEMA = build_schema(
    pickup_event_id=LONG,
    return_event_id=LONG,
    board_id=TEXT,
    user_id=TEXT,
    start_time=TIME,
    start_station_id=TEXT,
    end_time=TIME,
    end_station_id=TEXT,
)
RANKED_ROUTES_SCHEMA = build_schema(
    start_station_id=TEXT, end_station_id=TEXT, trip_count=LONG, route_rank=LONG
)
