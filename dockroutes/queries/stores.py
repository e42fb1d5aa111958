"""Queries that populate, upsert and read the stored top-N lists and tables."""

from pyspark.sql import DataFrame, SparkSession

from dockroutes.plans import top_lists, upkeep, user_documents
from dockroutes.queries.standard import (
    COLD_SEASON,
    CURRENT_NAMES_SQL,
    LAST_REFRESH,
    LATEST_DOCUMENTS_SQL,
    MONTHLY_ROUTE_COUNTS_SQL,
    MOST_USED_SQL,
    ROUTE_SQL,
    ROUTED_TRIPS_SQL,
    SEASON_ROUTE_COUNTS_SQL,
)
from dockroutes.schemas import RANKED_ROUTES_SCHEMA, ROUTE
from dockroutes.sources.tables import load_table, get_table_path
from dockroutes.storage.scratch import new_scratch_path
from dockroutes.storage.top_lists import TopListStore


def _build_monthly_top_lists(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    trips_path = get_table_path(data_dir, "trips")
    stored_df = top_lists.store_monthly_lists(
        spark, trips_path, new_scratch_path(spark), kind
    ).rows
    return stored_df.select("period_month", *RANKED_ROUTES_SCHEMA.names)


def top_routes_per_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and read back the top 10 destinations per start station and month."""
    return _build_monthly_top_lists(spark, data_dir, "start")


TOP_ROUTES_PER_START_SQL = f"""
SELECT *,
    row_number() OVER (PARTITION BY period_month, start_station_id {MOST_USED_SQL}) AS route_rank
FROM {MONTHLY_ROUTE_COUNTS_SQL} QUALIFY route_rank <= 10
"""


def top_routes_per_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and read back the top 10 origins per end station and month."""
    return _build_monthly_top_lists(spark, data_dir, "end")


TOP_ROUTES_PER_END_SQL = f"""
SELECT *,
    row_number() OVER (PARTITION BY period_month, end_station_id {MOST_USED_SQL}) AS route_rank
FROM {MONTHLY_ROUTE_COUNTS_SQL} QUALIFY route_rank <= 10
"""


def save_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and read back the top 10 routes per start station for the entire cold season."""
    store = TopListStore(spark, new_scratch_path(spark), "start", "range")
    store.save(
        top_lists.count_routes_in_period(
            load_table(spark, data_dir, "trips"), COLD_SEASON
        )
    )
    return store.read(COLD_SEASON.label).select(*RANKED_ROUTES_SCHEMA.names)


SAVE_REPORT_TABLE_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY start_station_id {MOST_USED_SQL}) AS route_rank
FROM {SEASON_ROUTE_COUNTS_SQL} QUALIFY route_rank <= 10
"""


def top_routes_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no stored list is missing, then merge them into an overall top 10 per month."""
    trips_path = get_table_path(data_dir, "trips")
    store_path = new_scratch_path(spark)
    top_lists.store_monthly_lists(spark, trips_path, store_path)
    top_routes_df = top_lists.merge_monthly_lists(spark, trips_path, store_path).rows
    return top_routes_df.select(
        "period_month", "route_rank", *ROUTE, "trip_count", "station_count"
    )


TOP_ROUTES_FROM_STORE_SQL = f"""
SELECT period_month, row_number() OVER (PARTITION BY period_month {MOST_USED_SQL}) AS route_rank,
    {ROUTE_SQL}, trip_count,
    count(DISTINCT start_station_id) OVER (PARTITION BY period_month) AS station_count
FROM {MONTHLY_ROUTE_COUNTS_SQL} QUALIFY route_rank <= 10
"""


def route_bounds_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time trip count bounds per listed route using only the stored monthly lists."""
    store_path = new_scratch_path(spark)
    top_lists.store_monthly_lists(spark, get_table_path(data_dir, "trips"), store_path)
    bounds_df = TopListStore(spark, store_path, "start").count_bounds()
    return bounds_df.withColumnRenamed("listed_periods", "listed_months")


ROUTE_BOUNDS_FROM_STORE_SQL = f"""
WITH entries AS ({TOP_ROUTES_PER_START_SQL}), full_lists AS (
    SELECT start_station_id AS station_id, period_month,
        list(end_station_id) AS listed, min(trip_count) AS cutoff
    FROM entries GROUP BY ALL HAVING count(*) = 10
), routes AS (
    SELECT {ROUTE_SQL}, count(*) AS listed_months, sum(trip_count)::BIGINT AS lower_count
    FROM entries GROUP BY ALL
)
SELECT routes.*, (lower_count + coalesce(sum(cutoff), 0))::BIGINT AS upper_count
FROM routes
LEFT JOIN full_lists ON station_id = start_station_id AND NOT list_contains(listed, end_station_id)
GROUP BY {ROUTE_SQL}, listed_months, lower_count
"""


def refresh_stored_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored lists with trips saved since the last refresh and return the diff."""
    trips_path = get_table_path(data_dir, "trips")
    store_path = new_scratch_path(spark)
    top_lists.store_monthly_lists(
        spark, trips_path, store_path, saved_before=LAST_REFRESH
    )
    return top_lists.refresh_monthly_lists(
        spark, trips_path, store_path, LAST_REFRESH
    ).rows


REFRESH_STORED_TOP_ROUTES_SQL = f"""
WITH old_counts AS (
    SELECT date_trunc('month', start_time)::DATE AS period_month, {ROUTE_SQL},
        count(*) AS trip_count
    FROM {ROUTED_TRIPS_SQL} WHERE start_time IS NOT NULL AND saved_at < '{LAST_REFRESH}'
    GROUP BY ALL
), old_lists AS (
    SELECT * FROM old_counts
    QUALIFY row_number() OVER (PARTITION BY period_month, start_station_id {MOST_USED_SQL}) <= 10
)
SELECT period_month, {ROUTE_SQL}, o.trip_count AS old_count, n.trip_count AS new_count,
    CASE
        WHEN old_count IS NULL THEN 'added'
        WHEN new_count IS NULL THEN 'dropped'
        WHEN old_count <> new_count THEN 'changed'
        ELSE 'same'
    END AS change_kind
FROM old_lists o FULL JOIN ({TOP_ROUTES_PER_START_SQL}) n USING (period_month, {ROUTE_SQL})
"""


def missing_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the requested cold season lists and report which lists are still missing."""
    input_paths = get_table_path(data_dir, "trips"), get_table_path(
        data_dir, "requests"
    )
    return top_lists.store_requested_lists(
        spark, *input_paths, COLD_SEASON, new_scratch_path(spark)
    ).rows


MISSING_STATIONS_SQL = f"""
WITH routes AS {SEASON_ROUTE_COUNTS_SQL}, needed AS (
    SELECT 'start' AS list_kind, start_station_id AS station_id, trip_count FROM routes
    UNION ALL SELECT 'end', end_station_id, trip_count FROM routes
)
SELECT list_kind, station_id, sum(trip_count)::BIGINT AS trip_count FROM needed
WHERE NOT EXISTS (
    SELECT 1 FROM requests r WHERE job_name = list_kind AND r.station_id = needed.station_id
        AND time_start = '{COLD_SEASON.start}' AND time_end = '{COLD_SEASON.end}'
)
GROUP BY ALL
"""


def route_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily route counts from monthly batches of saved trips and return the final table."""
    trips_path = get_table_path(data_dir, "trips")
    return upkeep.update_daily_counts(spark, trips_path, new_scratch_path(spark)).rows


ROUTE_COUNTS_UPSERT_SQL = f"""
SELECT start_time::DATE AS trip_date, {ROUTE_SQL}, count(*) AS trip_count,
    count(DISTINCT date_trunc('month', saved_at)) AS batch_count,
    max(date_trunc('month', saved_at))::DATE AS last_batch
FROM {ROUTED_TRIPS_SQL} WHERE start_time IS NOT NULL GROUP BY ALL
"""


def station_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert station names from trips into the station register and return it with change types."""
    input_paths = get_table_path(data_dir, "trips"), get_table_path(
        data_dir, "stations"
    )
    merged_df = upkeep.update_register(
        spark, *input_paths, new_scratch_path(spark)
    ).rows
    return merged_df.select(
        "station_id", "station_name", "old_name", "district", "change_kind"
    )


STATION_REGISTER_UPSERT_SQL = f"""
SELECT station_id, coalesce(n.station_name, s.station_name) AS station_name,
    s.station_name AS old_name, district,
    CASE
        WHEN s.station_id IS NULL THEN 'inserted'
        WHEN n.station_name IS NULL OR n.station_name = s.station_name THEN 'unchanged'
        ELSE 'renamed'
    END AS change_kind
FROM stations s FULL JOIN {CURRENT_NAMES_SQL} n USING (station_id)
"""


def fill_and_merge_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the requested lists, backfill the rest and merge them into the cold season top 10."""
    trips_path, requests_path = (
        get_table_path(data_dir, name) for name in ("trips", "requests")
    )
    store_path = new_scratch_path(spark)
    output_path = new_scratch_path(spark)
    top_lists.store_requested_lists(
        spark, trips_path, requests_path, COLD_SEASON, store_path
    )
    return top_lists.fill_and_merge_lists(
        spark, trips_path, store_path, COLD_SEASON, output_path
    ).rows


FILL_AND_MERGE_TOP_ROUTES_SQL = f"""
WITH counts AS (
    SELECT *, EXISTS (
        SELECT 1 FROM requests WHERE job_name = 'start' AND station_id = start_station_id
            AND time_start = '{COLD_SEASON.start}' AND time_end = '{COLD_SEASON.end}'
    ) AS was_stored
    FROM {SEASON_ROUTE_COUNTS_SQL}
)
SELECT row_number() OVER ({MOST_USED_SQL}) AS route_rank, {ROUTE_SQL}, trip_count,
    if(was_stored, 'reused', 'added') AS list_source,
    (SELECT count(DISTINCT start_station_id) FROM counts WHERE was_stored) AS reused_lists,
    (SELECT count(DISTINCT start_station_id) FROM counts WHERE NOT was_stored) AS added_lists
FROM counts QUALIFY route_rank <= 10
"""


def user_docs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all saved trips into the user documents and return one row per route entry."""
    documents_path, trips_path = (
        get_table_path(data_dir, name) for name in ("user_docs", "trips")
    )
    return user_documents.update_user_documents(
        spark, documents_path, trips_path, new_scratch_path(spark)
    ).rows


USER_DOCS_UPSERT_SQL = f"""
WITH documents AS {LATEST_DOCUMENTS_SQL}, entries AS (
    SELECT user_id, place, entry.start_time, entry.start_station_id, entry.end_station_id
    FROM (
        SELECT user_id, unnest(routes) AS entry, unnest(range(len(routes))) AS place FROM documents
    )
    UNION ALL BY NAME
    SELECT DISTINCT user_id, trip_id, saved_at, start_time, {ROUTE_SQL}
    FROM trips WHERE user_id IS NOT NULL
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY place NULLS LAST, saved_at, trip_id)
        AS entry_no,
    start_time, {ROUTE_SQL},
    greatest(documents.updated_at, max(saved_at) OVER (PARTITION BY user_id)) AS updated_at
FROM entries LEFT JOIN documents USING (user_id)
"""
