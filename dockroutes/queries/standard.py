"""Settings and shared SQL fragments for the built-in queries."""

from datetime import date, datetime

from dockroutes.periods import Period

COLD_SEASON = Period(datetime(2023, 11, 1), datetime(2024, 2, 29, 23, 59, 59))
MAIN_STATION = "3"
SHARED_ACCOUNT = "u7"
LAST_REFRESH = datetime(2024, 2, 1)
TRAINING_END = datetime(2024, 3, 1)
FORECAST_START = date(2024, 3, 4)

IN_SEASON_SQL = f"start_time BETWEEN '{COLD_SEASON.start}' AND '{COLD_SEASON.end}'"
ROUTE_SQL = "start_station_id, end_station_id"
MOST_USED_SQL = f"ORDER BY trip_count DESC, {ROUTE_SQL}"
ROUTED_TRIPS_SQL = """(
    SELECT * FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
)"""
ALL_ROUTE_COUNTS_SQL = f"""(
    SELECT {ROUTE_SQL}, count(*) AS trip_count FROM {ROUTED_TRIPS_SQL} GROUP BY ALL
)"""
SEASON_ROUTE_COUNTS_SQL = f"""(
    SELECT {ROUTE_SQL}, count(*) AS trip_count
    FROM {ROUTED_TRIPS_SQL} WHERE {IN_SEASON_SQL} GROUP BY ALL
)"""
SEASON_USER_COUNTS_SQL = f"""(
    SELECT user_id, {ROUTE_SQL}, count(*) AS trip_count
    FROM {ROUTED_TRIPS_SQL} WHERE {IN_SEASON_SQL} AND user_id IS NOT NULL GROUP BY ALL
)"""
MONTHLY_ROUTE_COUNTS_SQL = f"""(
    SELECT date_trunc('month', start_time)::DATE AS period_month, {ROUTE_SQL},
        count(*) AS trip_count
    FROM {ROUTED_TRIPS_SQL} WHERE start_time IS NOT NULL GROUP BY ALL
)"""
NAME_MENTIONS_SQL = """(
    SELECT * FROM (
        SELECT start_station_id AS station_id, start_station_name AS station_name, start_time
        FROM trips
        UNION ALL
        SELECT end_station_id, end_station_name, start_time FROM trips
    )
    WHERE station_id IS NOT NULL AND station_name IS NOT NULL
)"""
CURRENT_NAMES_SQL = f"""(
    SELECT station_id, station_name, start_time AS named_at FROM {NAME_MENTIONS_SQL}
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY start_time DESC NULLS LAST, station_name DESC
    ) = 1
)"""
LATEST_DOCUMENTS_SQL = """(
    SELECT * FROM user_docs WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, doc_id DESC
    ) = 1
)"""
RIDE_SECONDS_SQL = (
    "floor((epoch_us(end_time) - epoch_us(start_time)) / 1000000)::BIGINT"
)
