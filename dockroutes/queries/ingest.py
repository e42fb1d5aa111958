"""Queries on the lines of the trip and request files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.functions.text import is_blank
from dockroutes.plans import ingest
from dockroutes.schemas import START_MONTH
from dockroutes.sources.lines import RESTORED_LINE_END, read_text, restore_files
from dockroutes.sources.request_files import REQUEST_FIELDS, request_parameters
from dockroutes.sources.tables import load_table
from dockroutes.sources.trip_files import filter_parsed_data_rows, parse_trip_lines
from dockroutes.storage.scratch import new_scratch_path, scratch_scope

PARSED_TRIP_LINES_SQL = r"""(
    WITH split AS (
        SELECT *, CASE
            WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
                nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
            ] END AS fields
        FROM trip_lines
    ), typed AS (
        SELECT *,
            CASE
                WHEN regexp_full_match(fields[2], '(\d\d?/){2}\d{4} ([01]?\d|2[0-3]):\d\d:[0-5]\d')
                    AND fields[2] NOT LIKE '%/0000 %'
                THEN try_strptime(fields[2], '%m/%d/%Y %H:%M:%S')
            END AS start_time,
            fields[4] AS start_station_id, fields[5] AS start_station_name,
            fields[8] AS end_station_id, fields[9] AS end_station_name, fields[10] AS user_id
        FROM split
    )
    SELECT *, CASE
        WHEN regexp_full_match(line_text, '[\x00-\x20]*') THEN 'blank'
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN NOT regexp_full_match(coalesce(fields[1], ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN 'non_numeric_lead'
        WHEN start_time IS NULL THEN 'bad_timestamp'
        WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'missing_station'
    END AS reject_reason
    FROM typed
)"""


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trip file lines as text, including headers and blank lines."""
    trip_files = restore_files(load_table(spark, data_dir, "trip_lines"))
    return read_text(spark, trip_files, RESTORED_LINE_END)


SCAN_TEXT_LINES_SQL = "SELECT line_text FROM trip_lines"


def filter_data_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter trip file lines to data rows: CSV records whose first field is numeric."""
    lines = filter_parsed_data_rows(
        parse_trip_lines(load_table(spark, data_dir, "trip_lines"))
    )
    return lines.select("line_id", "file_name", "line_text")


FILTER_DATA_ROWS_SQL = f"""
SELECT line_id, file_name, line_text FROM {PARSED_TRIP_LINES_SQL}
WHERE coalesce(reject_reason, '') NOT IN ('blank', 'bad_quoting', 'non_numeric_lead')
"""


def normalize_start_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data row's raw start time and its parsed timestamp (null if invalid)."""
    lines = filter_parsed_data_rows(
        parse_trip_lines(load_table(spark, data_dir, "trip_lines"))
    )
    return lines.select("line_id", "start_text", "start_time")


NORMALIZE_START_TIME_SQL = f"""
SELECT line_id, fields[2] AS start_text, start_time FROM {PARSED_TRIP_LINES_SQL}
WHERE coalesce(reject_reason, '') NOT IN ('blank', 'bad_quoting', 'non_numeric_lead')
"""


def ingest_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip CSV files and return the typed trip table."""
    output_path = new_scratch_path(spark)
    with scratch_scope(spark):
        trip_files = restore_files(load_table(spark, data_dir, "trip_lines"))
        result = ingest.load_trip_files(
            spark, trip_files, output_path, line_end=RESTORED_LINE_END
        )
    return result.rows.drop(START_MONTH)


INGEST_TRIPS_CSV_SQL = f"""
SELECT start_time, start_station_id, start_station_name, end_station_id, end_station_name, user_id
FROM {PARSED_TRIP_LINES_SQL} WHERE reject_reason IS NULL
"""


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip lines and return the quarantined lines with their reject reasons."""
    output_path = new_scratch_path(spark)
    ingest.load_trip_lines(load_table(spark, data_dir, "trip_lines"), output_path)
    return ingest.read_rejected_lines(spark, output_path)


QUARANTINE_REJECTS_SQL = f"""
SELECT line_id, file_name, line_text, reject_reason
FROM {PARSED_TRIP_LINES_SQL} WHERE reject_reason IS NOT NULL
"""


def trip_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip file's line, blank, trip and duplicate counts and its time range."""
    lines = load_table(spark, data_dir, "trip_lines")
    return ingest.audit_trip_lines(lines, new_scratch_path(spark)).rows


TRIP_FILE_AUDIT_SQL = f"""
SELECT file_name, count(*) AS line_count,
    count(*) FILTER (reject_reason = 'blank') AS blank_count,
    count(*) FILTER (reject_reason IS NULL) AS trip_count,
    trip_count - count(DISTINCT line_text) FILTER (reject_reason IS NULL) AS repeat_count,
    min(start_time) FILTER (reject_reason IS NULL) AS first_start,
    max(start_time) FILTER (reject_reason IS NULL) AS last_start,
    max(length(line_text)) AS max_length
FROM {PARSED_TRIP_LINES_SQL} GROUP BY file_name
"""


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request line's load status and, for valid lines, the typed request fields."""
    lines = load_table(spark, data_dir, "request_lines")
    parsed_requests = ingest.load_request_lines(lines, new_scratch_path(spark)).rows
    return parsed_requests.select("line_id", "job_name", "load_status", *REQUEST_FIELDS)


LOAD_REQUESTS_SQL = r"""
WITH typed AS (
    SELECT *, string_split(line_text, ',')[1] AS station, [
        CASE WHEN regexp_full_match(f, '\d{8}([01]\d|2[0-3])\d\d[0-5]\d') AND f NOT LIKE '0000%'
            THEN try_strptime(f, '%Y%m%d%H%M%S') END
        FOR f IN string_split(line_text, ',')
    ] AS times
    FROM request_lines
)
SELECT line_id, job_name,
    CASE
        WHEN regexp_full_match(line_text, '[\x00-\x20]*') THEN 'blank'
        WHEN station = '' THEN 'missing_station'
        WHEN times[2] IS NULL OR times[3] IS NULL THEN 'bad_bound'
        ELSE 'ok'
    END AS load_status,
    CASE WHEN load_status = 'ok' THEN station END AS station_id,
    CASE WHEN load_status = 'ok' THEN times[2] END AS time_start,
    CASE WHEN load_status = 'ok' THEN times[3] END AS time_end
FROM typed
"""


def explode_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request line into the named parameters used by the station jobs."""
    return request_parameters(load_table(spark, data_dir, "request_lines"))


EXPLODE_REQUEST_FIELDS_SQL = """
WITH split AS (
    SELECT line_id, job_name, string_split(rtrim(line_text, ','), ',') AS fields
    FROM request_lines WHERE NOT regexp_full_match(line_text, ',+')
), fields AS (
    SELECT line_id, job_name, unnest(range(len(fields))) AS field_no, unnest(fields) AS field_value
    FROM split
)
SELECT line_id, field_no,
    CASE field_no
        WHEN 0 THEN CASE job_name WHEN 'end' THEN 'endStation' ELSE 'startStation' END
        WHEN 1 THEN 'timeStart'
        WHEN 2 THEN 'timeEnd'
        ELSE field_no::VARCHAR
    END AS field_key,
    field_value
FROM fields
"""


def count_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and blank request file lines per job."""
    return (
        load_table(spark, data_dir, "request_lines")
        .groupBy("job_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_blank(F.col("line_text"))).alias("blank_count"),
        )
    )


COUNT_EMPTY_LINES_SQL = r"""
SELECT job_name, count(*) AS line_count,
    count(*) FILTER (regexp_full_match(line_text, '[\x00-\x20]*')) AS blank_count
FROM request_lines GROUP BY job_name
"""
