"""Queries on user riding patterns."""

from pyspark.sql import DataFrame, SparkSession

from dockroutes.operators import riders
from dockroutes.queries.standard import ROUTE_SQL, ROUTED_TRIPS_SQL
from dockroutes.sources.tables import load_table


def user_favourite_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most used route and its share of their trips."""
    return riders.get_favourite_routes(load_table(spark, data_dir, "trips"))


USER_FAVOURITE_ROUTE_SQL = f"""
WITH counts AS (
    SELECT user_id, {ROUTE_SQL}, count(*) AS route_trips
    FROM {ROUTED_TRIPS_SQL} WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT *, sum(route_trips) OVER rider::BIGINT AS user_trips, count(*) OVER rider AS route_count,
    route_trips / sum(route_trips) OVER rider AS route_share
FROM counts WINDOW rider AS (PARTITION BY user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY route_trips DESC, {ROUTE_SQL}) = 1
"""


def commuter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes on which a user made a same-day round trip on at least three days."""
    return riders.find_commutes(load_table(spark, data_dir, "trips"))


COMMUTER_ROUTES_SQL = """
SELECT o.user_id, o.start_station_id, o.end_station_id,
    count(DISTINCT o.start_time::DATE) AS commute_days,
    min(o.start_time::DATE) AS first_day, max(o.start_time::DATE) AS last_day
FROM trips o JOIN trips b ON b.user_id = o.user_id
    AND b.start_station_id = o.end_station_id AND b.end_station_id = o.start_station_id
    AND b.start_time::DATE = o.start_time::DATE AND b.start_time > o.start_time
WHERE o.start_station_id <> o.end_station_id
GROUP BY ALL HAVING commute_days >= 3
"""


def user_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's back-to-back trips into journeys from origin to final destination."""
    return riders.build_journeys(load_table(spark, data_dir, "trips"))


USER_JOURNEYS_SQL = f"""
WITH legs AS (
    SELECT DISTINCT * FROM {ROUTED_TRIPS_SQL} WHERE user_id IS NOT NULL AND end_time >= start_time
), flagged AS (
    SELECT *, start_station_id = lag(end_station_id) OVER in_order
        AND epoch_us(start_time) - epoch_us(lag(end_time) OVER in_order) BETWEEN 0 AND 900000000
        AS continues
    FROM legs WINDOW in_order AS (PARTITION BY user_id ORDER BY start_time, trip_id)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY user_id ORDER BY start_time, trip_id) AS journey
    FROM flagged
)
SELECT first(trip_id ORDER BY n.start_time, trip_id) AS first_trip_id, user_id,
    min(n.start_time) AS start_time,
    first(n.start_station_id ORDER BY n.start_time, trip_id) AS start_station_id,
    last(n.end_time ORDER BY n.start_time, trip_id) AS end_time,
    last(n.end_station_id ORDER BY n.start_time, trip_id) AS end_station_id,
    count(*) AS leg_count
FROM numbered n GROUP BY user_id, journey
"""
