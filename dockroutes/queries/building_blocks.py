"""Queries that demonstrate the individual transformations used to build the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.operators import filters
from dockroutes.operators.counts import (
    count_routes,
    count_stations,
    count_trips,
    select_station_ids,
    with_report_line,
)
from dockroutes.operators.ranges import filter_by_ranges
from dockroutes.operators.ranking import sort_by_count, top_overall
from dockroutes.operators.stations import get_current_station_names, with_station_names
from dockroutes.plans import route_keys
from dockroutes.plans.station_reports import save_text_report
from dockroutes.queries.standard import (
    ALL_ROUTE_COUNTS_SQL,
    COLD_SEASON,
    CURRENT_NAMES_SQL,
    IN_SEASON_SQL,
    MAIN_STATION,
    MOST_USED_SQL,
    ROUTE_SQL,
    SEASON_ROUTE_COUNTS_SQL,
    SHARED_ACCOUNT,
)
from dockroutes.schemas import END, ROUTE, START
from dockroutes.sources.lines import RESTORED_LINE_END, read_text
from dockroutes.sources.tables import load_table, get_table_path
from dockroutes.storage.scratch import new_scratch_path

TRIP_COLUMNS = ("trip_id", "user_id", "start_time", *ROUTE)
TRIP_ROWS_SQL = f"SELECT {', '.join(TRIP_COLUMNS)} FROM trips"
TIME_KEY_SQL = "strftime(start_time, '%Y%m%d%H%M%S')::BIGINT AS time_key"
ROUTE_KEY_SQL = """
CASE WHEN NOT contains(start_station_id || end_station_id, '>')
    THEN start_station_id || '>' || end_station_id END AS route_key
"""


def _load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trips").select(*TRIP_COLUMNS)


def _load_season_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_by_period(_load_trips(spark, data_dir), COLD_SEASON)


def filter_time_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start within the cold season, using inclusive bounds."""
    return _load_season_trips(spark, data_dir)


FILTER_TIME_INCLUSIVE_SQL = f"{TRIP_ROWS_SQL} WHERE {IN_SEASON_SQL}"


def filter_time_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start within the cold season, using exclusive bounds."""
    return filters.filter_by_period(_load_trips(spark, data_dir), COLD_SEASON.strict())


FILTER_TIME_EXCLUSIVE_SQL = f"""
{TRIP_ROWS_SQL} WHERE start_time > '{COLD_SEASON.start}' AND start_time < '{COLD_SEASON.end}'
"""


def filter_start_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start at the main station."""
    return filters.filter_by_start_station(_load_trips(spark, data_dir), MAIN_STATION)


FILTER_START_STATION_SQL = f"{TRIP_ROWS_SQL} WHERE start_station_id = '{MAIN_STATION}'"


def filter_end_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that end at the main station."""
    return filters.filter_by_end_station(_load_trips(spark, data_dir), MAIN_STATION)


FILTER_END_STATION_SQL = f"{TRIP_ROWS_SQL} WHERE end_station_id = '{MAIN_STATION}'"


def filter_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips for the shared account."""
    return filters.filter_by_user(_load_trips(spark, data_dir), SHARED_ACCOUNT)


FILTER_USER_SQL = f"{TRIP_ROWS_SQL} WHERE user_id = '{SHARED_ACCOUNT}'"


def filter_by_scalar_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter trips by the first complete end-station request, passed as single-value DataFrames."""
    param_columns = ("station_id", "time_start", "time_end")
    requests = load_table(spark, data_dir, "requests").filter(
        F.col("job_name") == "end"
    )
    first_request = (
        filters.filter_not_null(requests, *param_columns).orderBy("request_id").limit(1)
    )
    return filters.filter_by_parameters(
        _load_trips(spark, data_dir), END, *map(first_request.select, param_columns)
    )


FILTER_BY_SCALAR_PARAMS_SQL = f"""
{TRIP_ROWS_SQL} JOIN (
    SELECT station_id, time_start, time_end FROM requests
    WHERE job_name = 'end' AND station_id IS NOT NULL
        AND time_start IS NOT NULL AND time_end IS NOT NULL
    ORDER BY request_id LIMIT 1
) ON end_station_id = station_id AND start_time BETWEEN time_start AND time_end
"""


def join_request_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start within any start-station request's period, using exclusive bounds."""
    requests = load_table(spark, data_dir, "requests").filter(
        F.col("job_name") == "start"
    )
    return filter_by_ranges(_load_trips(spark, data_dir), requests, inclusive=False)


JOIN_REQUEST_RANGE_SQL = f"""
{TRIP_ROWS_SQL} WHERE EXISTS (
    SELECT 1 FROM requests
    WHERE job_name = 'start' AND start_time > time_start AND start_time < time_end
)
"""


def trips_in_event_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start within any ``event`` reporting period, using exclusive bounds."""
    event_periods = load_table(spark, data_dir, "report_periods").filter(
        F.col("period_kind") == "event"
    )
    return filter_by_ranges(
        _load_trips(spark, data_dir), event_periods, inclusive=False
    )


TRIPS_IN_EVENT_PERIODS_SQL = f"""
{TRIP_ROWS_SQL} WHERE EXISTS (
    SELECT 1 FROM report_periods
    WHERE period_kind = 'event' AND start_time > time_start AND start_time < time_end
)
"""


def project_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the non-null end station IDs from all trips, keeping duplicates."""
    return select_station_ids(_load_trips(spark, data_dir), END)


PROJECT_STATION_SQL = """
SELECT end_station_id AS station_id FROM trips WHERE end_station_id IS NOT NULL
"""


def count_per_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per end station."""
    return count_trips(filters.filter_not_null(_load_trips(spark, data_dir), END), END)


COUNT_PER_ELEMENT_SQL = """
SELECT end_station_id, count(*) AS trip_count FROM trips
WHERE end_station_id IS NOT NULL GROUP BY ALL
"""


def project_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cold-season departures per station as ``(station_id, trip_count)`` records."""
    return count_stations(_load_season_trips(spark, data_dir), START)


PROJECT_COUNT_RECORDS_SQL = f"""
SELECT start_station_id AS station_id, count(*) AS trip_count FROM trips
WHERE start_station_id IS NOT NULL AND {IN_SEASON_SQL} GROUP BY ALL
"""


def top_k_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the most departures in the cold season."""
    counts = project_count_records(spark, data_dir)
    return top_overall(counts, ties=["station_id"], name="station_rank")


TOP_K_STATIONS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY trip_count DESC, station_id) AS station_rank
FROM ({PROJECT_COUNT_RECORDS_SQL}) QUALIFY station_rank <= 10
"""


def format_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold-season departure counts per station with a formatted ``report_line``."""
    return with_report_line(project_count_records(spark, data_dir), "station_id")


FORMAT_REPORT_LINES_SQL = f"""
SELECT *, station_id || ': ' || trip_count AS report_line FROM ({PROJECT_COUNT_RECORDS_SQL})
"""


def write_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the departures report to text files and read its lines back."""
    output = new_scratch_path(spark)
    save_text_report(project_count_records(spark, data_dir), "station_id", output)
    return read_text(spark, f"{output}/report", RESTORED_LINE_END).toDF("report_line")


WRITE_REPORT_TEXT_SQL = f"SELECT report_line FROM ({FORMAT_REPORT_LINES_SQL})"


def sort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold-season route counts sorted by descending trip count."""
    return sort_by_count(count_routes(_load_season_trips(spark, data_dir)))


SORT_COUNTS_SQL = f"SELECT * FROM {SEASON_ROUTE_COUNTS_SQL} {MOST_USED_SQL}"


def join_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all-time route counts with the latest station names recorded in trips."""
    trips_df = load_table(spark, data_dir, "trips")
    return with_station_names(
        count_routes(trips_df), get_current_station_names(trips_df)
    )


JOIN_STATION_NAMES_SQL = f"""
SELECT routes.*, s.station_name AS start_station_name, e.station_name AS end_station_name
FROM {ALL_ROUTE_COUNTS_SQL} routes
LEFT JOIN {CURRENT_NAMES_SQL} s ON s.station_id = start_station_id
LEFT JOIN {CURRENT_NAMES_SQL} e ON e.station_id = end_station_id
"""


def add_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's start time and its numeric encoding, ``time_key``."""
    keyed_trips = route_keys.with_time_key(_load_trips(spark, data_dir))
    return keyed_trips.select("trip_id", "start_time", "time_key")


ADD_TIME_KEY_SQL = f"SELECT trip_id, start_time, {TIME_KEY_SQL} FROM trips"


def add_route_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's station IDs and its composite ``route_key``."""
    return route_keys.with_route_key(_load_trips(spark, data_dir)).select(
        "trip_id", *ROUTE, "route_key"
    )


ADD_ROUTE_KEY_SQL = f"SELECT trip_id, {ROUTE_SQL}, {ROUTE_KEY_SQL} FROM trips"


def add_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each trip's time and route keys; trips with no valid route key are also reported."""
    keyed_trips = route_keys.generate_trip_keys(
        spark, get_table_path(data_dir, "trips"), new_scratch_path(spark)
    ).rows
    return keyed_trips.select("trip_id", "time_key", "route_key")


ADD_TRIP_KEYS_SQL = f"SELECT trip_id, {TIME_KEY_SQL}, {ROUTE_KEY_SQL} FROM trips"


def split_route_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cold-season trips by route key, then parse both station IDs from the key."""
    keyed_trips = filters.filter_not_null(
        route_keys.with_route_key(_load_season_trips(spark, data_dir)), "route_key"
    )
    return route_keys.with_station_ids_from_key(count_trips(keyed_trips, "route_key"))


SPLIT_ROUTE_KEY_SQL = f"""
SELECT {ROUTE_KEY_SQL}, trip_count, {ROUTE_SQL} FROM {SEASON_ROUTE_COUNTS_SQL}
WHERE route_key IS NOT NULL
"""


def route_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all-time counts by route key only, then parse the station IDs from the saved keys."""
    trips_path = get_table_path(data_dir, "trips")
    saved_counts = route_keys.save_keyed_route_counts(
        spark, trips_path, new_scratch_path(spark)
    ).rows
    return route_keys.with_station_ids_from_key(
        with_report_line(saved_counts, "route_key")
    )


ROUTE_KEY_COUNTS_SQL = f"""
SELECT {ROUTE_KEY_SQL}, trip_count, route_key || ': ' || trip_count AS report_line, {ROUTE_SQL}
FROM {ALL_ROUTE_COUNTS_SQL} WHERE route_key IS NOT NULL
"""
