"""Queries for route reports by period, by user and for batches of requests."""

from pyspark.sql import DataFrame, SparkSession

from dockroutes.operators import requests
from dockroutes.operators.counts import count_routes
from dockroutes.operators.documents import unnest_routes
from dockroutes.operators.filters import filter_not_null, filter_by_period
from dockroutes.operators.ranges import BOUNDS
from dockroutes.operators.ranking import rank_routes
from dockroutes.operators.stations import with_station_names
from dockroutes.plans import period_reports, user_reports
from dockroutes.queries.standard import (
    COLD_SEASON,
    CURRENT_NAMES_SQL,
    IN_SEASON_SQL,
    MOST_USED_SQL,
    ROUTE_SQL,
    ROUTED_TRIPS_SQL,
    SEASON_ROUTE_COUNTS_SQL,
    SEASON_USER_COUNTS_SQL,
)
from dockroutes.schemas import ROUTE
from dockroutes.sources.tables import load_table, get_table_path
from dockroutes.storage.scratch import new_scratch_path

BOTH_NAMES_SQL = (
    "s.station_name AS start_station_name, e.station_name AS end_station_name"
)
JOIN_REGISTER_SQL = """
LEFT JOIN stations s ON s.station_id = start_station_id
LEFT JOIN stations e ON e.station_id = end_station_id
"""
JOIN_CURRENT_NAMES_SQL = f"""
LEFT JOIN {CURRENT_NAMES_SQL} s ON s.station_id = start_station_id
LEFT JOIN {CURRENT_NAMES_SQL} e ON e.station_id = end_station_id
"""


def top_routes_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cold season's top ten routes by trip count."""
    trips_path = get_table_path(data_dir, "trips")
    output_path = new_scratch_path(spark)
    return period_reports.run_top_routes_report(
        spark, trips_path, COLD_SEASON, output_path
    ).rows


TOP_ROUTES_OVERALL_SQL = f"""
SELECT row_number() OVER ({MOST_USED_SQL}) AS route_rank, * FROM {SEASON_ROUTE_COUNTS_SQL}
QUALIFY route_rank <= 10
"""


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cold-season routes by descending trip count, with names from the stations table."""
    counts = count_routes(
        filter_by_period(load_table(spark, data_dir, "trips"), COLD_SEASON)
    )
    routes = with_station_names(
        rank_routes(counts), load_table(spark, data_dir, "stations")
    )
    name_cols = "start_station_name", "end_station_name"
    return routes.select(*ROUTE, "trip_count", *name_cols, "route_rank").orderBy(
        "route_rank"
    )


ROUTE_COUNTS_SQL = f"""
SELECT routes.*, {BOTH_NAMES_SQL}, row_number() OVER ({MOST_USED_SQL}) AS route_rank
FROM {SEASON_ROUTE_COUNTS_SQL} routes {JOIN_REGISTER_SQL}
"""


def period_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all four cold-season reports in one restartable run."""
    trips_path = get_table_path(data_dir, "trips")
    return period_reports.run_period_reports(
        spark, trips_path, COLD_SEASON, new_scratch_path(spark)
    ).rows


PERIOD_REPORTS_RUN_SQL = f"""
WITH routes AS {SEASON_ROUTE_COUNTS_SQL}, reports AS (
    SELECT 'start' AS report_name, start_station_id AS subject_id, * FROM routes
    UNION ALL SELECT 'end', end_station_id, * FROM routes
    UNION ALL SELECT 'overall', 'all', * FROM routes
    UNION ALL SELECT 'user', * FROM {SEASON_USER_COUNTS_SQL}
)
SELECT *, row_number() OVER (PARTITION BY report_name, subject_id {MOST_USED_SQL}) AS route_rank
FROM reports QUALIFY report_name <> 'overall' OR route_rank <= 10
"""


def export_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cold season's station and user charts and read them back as one row per bar."""
    paths = get_table_path(data_dir, "trips"), get_table_path(data_dir, "stations")
    charts = period_reports.export_charts(
        spark, *paths, COLD_SEASON, new_scratch_path(spark)
    ).rows
    bars = unnest_routes(charts, "bars", "bar_no")
    return bars.select("chart_kind", "chart_id", "bar_no", "bar_label", "trip_count")


EXPORT_CHART_DATA_SQL = f"""
WITH bars AS (
    SELECT 'station' AS chart_kind, start_station_id AS chart_id, * FROM {SEASON_ROUTE_COUNTS_SQL}
    UNION ALL SELECT 'user', * FROM {SEASON_USER_COUNTS_SQL}
)
SELECT chart_kind, chart_id,
    row_number() OVER (PARTITION BY chart_kind, chart_id {MOST_USED_SQL}) AS bar_no,
    if(chart_kind = 'user', coalesce(s.station_name, start_station_id) || ' to ', '')
        || coalesce(e.station_name, end_station_id) AS bar_label,
    trip_count
FROM bars {JOIN_REGISTER_SQL}
"""


def user_routes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route counts with station names for the first complete user request."""
    valid_requests = filter_not_null(
        requests.filter_user_requests(load_table(spark, data_dir, "requests")), *BOUNDS
    )
    request = valid_requests.orderBy("request_id").select(
        "user_id", *BOUNDS
    ).first() or (None, None, None)
    trips_path = get_table_path(data_dir, "trips")
    return user_reports.run_user_report(
        spark, trips_path, *request, new_scratch_path(spark)
    ).rows


USER_ROUTES_REPORT_SQL = f"""
WITH request AS (
    SELECT user_id, time_start, time_end FROM requests
    WHERE job_name = 'user' AND user_id IS NOT NULL
        AND time_start IS NOT NULL AND time_end IS NOT NULL
    ORDER BY request_id LIMIT 1
)
SELECT user_id, {ROUTE_SQL}, {BOTH_NAMES_SQL}, count(*) AS trip_count
FROM {ROUTED_TRIPS_SQL} JOIN request USING (user_id) {JOIN_CURRENT_NAMES_SQL}
WHERE start_time BETWEEN time_start AND time_end
GROUP BY ALL
"""


def all_users_routes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cold-season route counts with station names, saved for lookup by user."""
    trips_path = get_table_path(data_dir, "trips")
    return user_reports.run_all_users_report(
        spark, trips_path, COLD_SEASON, new_scratch_path(spark)
    ).rows


ALL_USERS_ROUTES_REPORT_SQL = f"""
SELECT user_id, {ROUTE_SQL}, {BOTH_NAMES_SQL}, trip_count
FROM {SEASON_USER_COUNTS_SQL} {JOIN_CURRENT_NAMES_SQL}
"""


def user_doc_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cold-season routes in each user's latest document and read back the saved report."""
    docs_path = get_table_path(data_dir, "user_docs")
    output_path = new_scratch_path(spark)
    results = user_reports.run_user_document_report(
        spark, docs_path, COLD_SEASON, output_path
    ).rows
    return unnest_routes(results, "routes", "route_rank")


USER_DOC_ROUTES_SQL = f"""
WITH latest AS (
    SELECT * FROM user_docs WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, doc_id DESC
    ) = 1
), counts AS (
    SELECT user_id, doc_id, {ROUTE_SQL}, count(*) AS trip_count
    FROM (SELECT user_id, doc_id, unnest(routes, recursive := true) FROM latest)
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND {IN_SEASON_SQL}
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY user_id {MOST_USED_SQL}) AS route_rank FROM counts
"""


def lookup_user_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips to a store keyed by user, then fetch the trips of the requested users."""
    store_path = new_scratch_path(spark)
    user_reports.store_trips_by_user(
        spark, get_table_path(data_dir, "trips"), store_path
    )
    user_requests = requests.filter_user_requests(
        load_table(spark, data_dir, "requests")
    )
    return user_reports.get_user_trip_table(spark, store_path).fetch(user_requests)


LOOKUP_USER_ROUTES_SQL = f"""
SELECT user_id, trip_id, start_time, {ROUTE_SQL} FROM trips
WHERE user_id IN (SELECT user_id FROM requests WHERE job_name = 'user')
"""


def batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts for all start-station and end-station requests."""
    tables = (load_table(spark, data_dir, name) for name in ("trips", "requests"))
    return requests.answer_station_requests(*tables)


BATCH_REQUESTS_SQL = f"""
WITH sides AS (
    SELECT 'start' AS job_name, start_station_id AS station_id, end_station_id AS far_station_id,
        start_time
    FROM {ROUTED_TRIPS_SQL}
    UNION ALL SELECT 'end', end_station_id, start_station_id, start_time FROM {ROUTED_TRIPS_SQL}
)
SELECT request_id, job_name, far_station_id, count(*) AS trip_count
FROM requests JOIN sides USING (job_name, station_id)
WHERE start_time BETWEEN time_start AND time_end
GROUP BY ALL
"""


def batch_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route counts for all user requests, with names from the stations table."""
    tables = (
        load_table(spark, data_dir, name) for name in ("trips", "requests", "stations")
    )
    return requests.answer_user_requests(*tables)


BATCH_USER_REQUESTS_SQL = f"""
WITH answers AS (
    SELECT request_id, user_id, {ROUTE_SQL}, count(*) AS trip_count
    FROM requests JOIN {ROUTED_TRIPS_SQL} USING (user_id)
    WHERE job_name = 'user' AND start_time BETWEEN time_start AND time_end
    GROUP BY ALL
)
SELECT answers.*, {BOTH_NAMES_SQL} FROM answers {JOIN_REGISTER_SQL}
"""


def top_routes_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each named reporting period."""
    tables = (load_table(spark, data_dir, name) for name in ("trips", "report_periods"))
    return requests.get_top_routes_per_period(*tables)


TOP_ROUTES_PER_PERIOD_SQL = f"""
WITH counts AS (
    SELECT period_id, {ROUTE_SQL}, count(*) AS trip_count
    FROM report_periods JOIN {ROUTED_TRIPS_SQL} ON start_time BETWEEN time_start AND time_end
    GROUP BY ALL
)
SELECT period_id, row_number() OVER (PARTITION BY period_id {MOST_USED_SQL}) AS route_rank,
    {ROUTE_SQL}, trip_count, sum(trip_count) OVER (PARTITION BY period_id)::BIGINT AS period_trips
FROM counts QUALIFY route_rank <= 10
"""
