"""Queries on route usage: over time, by direction, by duration and between districts."""

from pyspark.sql import DataFrame, SparkSession

from dockroutes.operators import flows, trends
from dockroutes.operators.counts import rollup_trips_and_riders
from dockroutes.operators.durations import compute_route_duration_stats
from dockroutes.queries.standard import (
    MONTHLY_ROUTE_COUNTS_SQL,
    MOST_USED_SQL,
    RIDE_SECONDS_SQL,
    ROUTE_SQL,
    ROUTED_TRIPS_SQL,
)
from dockroutes.schemas import ROUTE
from dockroutes.sources.tables import load_table


def route_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and distinct users per month and route, with subtotals and a grand total."""
    return rollup_trips_and_riders(load_table(spark, data_dir, "trips"))


ROUTE_COUNTS_ROLLUP_SQL = f"""
WITH dated AS (
    SELECT strftime(start_time, '%Y-%m') AS m, start_station_id AS s, end_station_id AS e, user_id
    FROM {ROUTED_TRIPS_SQL} WHERE start_time IS NOT NULL
)
SELECT ['route', 'station', 'month', 'all'][1 + grouping(m) + grouping(s) + grouping(e)] AS grain,
    coalesce(m, '*') AS month_text,
    coalesce(s, '*') AS start_station_id, coalesce(e, '*') AS end_station_id,
    count(*) AS trip_count, count(DISTINCT user_id) AS user_count
FROM dated GROUP BY ROLLUP (m, s, e) HAVING count(*) > 0
"""


def route_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month rank changes for each month's top ten routes."""
    return trends.compute_monthly_rank_changes(load_table(spark, data_dir, "trips"))


ROUTE_RANK_CHANGES_SQL = f"""
WITH ranked AS (
    SELECT period_month,
        row_number() OVER (PARTITION BY period_month {MOST_USED_SQL}) AS route_rank,
        {ROUTE_SQL}, trip_count
    FROM {MONTHLY_ROUTE_COUNTS_SQL}
)
SELECT r.*, p.route_rank AS previous_rank, coalesce(p.trip_count, 0) AS previous_count,
    p.route_rank - r.route_rank AS rank_gain
FROM ranked r LEFT JOIN ranked p ON p.period_month + INTERVAL 1 MONTH = r.period_month
    AND p.start_station_id = r.start_station_id AND p.end_station_id = r.end_station_id
WHERE r.route_rank <= 10
"""


def top_routes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes per hour of day, separately for weekdays and weekends."""
    return trends.get_top_routes_by_hour(load_table(spark, data_dir, "trips"))


TOP_ROUTES_BY_HOUR_SQL = f"""
WITH counts AS (
    SELECT CASE WHEN isodow(start_time) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_kind,
        hour(start_time) AS start_hour, {ROUTE_SQL}, count(*) AS trip_count
    FROM {ROUTED_TRIPS_SQL} WHERE start_time IS NOT NULL GROUP BY ALL
)
SELECT day_kind, start_hour,
    row_number() OVER (PARTITION BY day_kind, start_hour {MOST_USED_SQL}) AS route_rank,
    {ROUTE_SQL}, trip_count
FROM counts QUALIFY route_rank <= 10
"""


def route_rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trip counts per route, with rolling seven-day and cumulative totals."""
    rolling_counts = trends.compute_rolling_route_counts(
        load_table(spark, data_dir, "trips")
    )
    return rolling_counts.select(
        *ROUTE, "trip_date", "trip_count", "week_count", "running_count"
    )


ROUTE_ROLLING_COUNTS_SQL = f"""
WITH daily AS (
    SELECT {ROUTE_SQL}, start_time::DATE AS trip_date, count(*) AS trip_count
    FROM {ROUTED_TRIPS_SQL} WHERE start_time IS NOT NULL GROUP BY ALL
)
SELECT *,
    sum(trip_count) OVER (by_date RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS week_count,
    sum(trip_count) OVER by_date::BIGINT AS running_count
FROM daily WINDOW by_date AS (PARTITION BY {ROUTE_SQL} ORDER BY trip_date)
"""


def route_direction_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip counts in both directions per station pair, to find mostly one-way routes."""
    return flows.compute_direction_balance(load_table(spark, data_dir, "trips"))


ROUTE_DIRECTION_BALANCE_SQL = f"""
SELECT *, abs(trips_ab - trips_ba) / (trips_ab + trips_ba) AS imbalance FROM (
    SELECT least({ROUTE_SQL}) AS station_a, greatest({ROUTE_SQL}) AS station_b,
        count(*) FILTER (start_station_id < end_station_id) AS trips_ab,
        count(*) FILTER (start_station_id > end_station_id) AS trips_ba
    FROM trips WHERE start_station_id <> end_station_id GROUP BY ALL
)
"""


def route_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, mean, median and 90th-percentile trip duration per route."""
    return compute_route_duration_stats(load_table(spark, data_dir, "trips"))


ROUTE_DURATION_STATS_SQL = f"""
WITH rides AS (SELECT {ROUTE_SQL}, {RIDE_SECONDS_SQL} AS seconds FROM {ROUTED_TRIPS_SQL})
SELECT {ROUTE_SQL}, count(*) AS trip_count, min(seconds) AS min_seconds,
    avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM rides WHERE seconds >= 0 GROUP BY {ROUTE_SQL}
"""


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and total great-circle distance in kilometres between districts."""
    tables = (load_table(spark, data_dir, name) for name in ("trips", "stations"))
    return flows.compute_district_flows(*tables)


DISTRICT_FLOWS_SQL = f"""
WITH rides AS (
    SELECT coalesce(s.district, 'unknown') AS start_district,
        coalesce(e.district, 'unknown') AS end_district,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(e.latitude - s.latitude) / 2), 2)
            + cos(radians(s.latitude)) * cos(radians(e.latitude))
                * pow(sin(radians(e.longitude - s.longitude) / 2), 2)
        )) AS km
    FROM {ROUTED_TRIPS_SQL}
    LEFT JOIN stations s ON s.station_id = start_station_id
    LEFT JOIN stations e ON e.station_id = end_station_id
)
SELECT start_district, end_district, count(*) AS trip_count, count(km) AS located_count,
    coalesce(sum(km), 0) AS total_km
FROM rides GROUP BY ALL
"""
