"""Route reports: per start station, per end station, overall and per user."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockroutes.operators.counts import count_routes, count_trips, count_user_routes
from dockroutes.operators.filters import (
    filter_by_user,
    filter_not_null,
    filter_by_start_station,
    filter_by_period,
    filter_by_end_station,
)
from dockroutes.operators.ranking import DEFAULT_TOP_N, rank_per_station, top_overall
from dockroutes.operators.stations import get_current_station_names, with_station_names
from dockroutes.periods import Period
from dockroutes.schemas import END, LONG, START, TEXT, build_schema
from dockroutes.storage.scratch import materialize

USER_ROUTES_SCHEMA = build_schema(
    user_id=TEXT,
    start_station_id=TEXT,
    end_station_id=TEXT,
    start_station_name=TEXT,
    end_station_name=TEXT,
    trip_count=LONG,
)


def _rank_opposite_stations(
    trips: DataFrame, station_col: str, opposite_col: str, length: int | None
) -> DataFrame:
    counts = count_routes(trips)
    if length is None:
        ranked = rank_per_station(counts, station_col, name="station_rank")
    else:
        ranked = top_overall(counts, length, name="station_rank")
    return ranked.select(opposite_col, "trip_count", "station_rank")


def destinations(
    trips: DataFrame, station_id: str, period: Period, length: int | None = None
) -> DataFrame:
    """Rank destinations of trips from a station in the period; return all or the top ``length``."""
    return _rank_opposite_stations(
        filter_by_start_station(filter_by_period(trips, period), station_id),
        START,
        END,
        length,
    )


def origins(
    trips: DataFrame, station_id: str, period: Period, length: int | None = None
) -> DataFrame:
    """Rank origins of trips to a station in the period; return all or the top ``length``."""
    return _rank_opposite_stations(
        filter_by_end_station(filter_by_period(trips, period), station_id),
        END,
        START,
        length,
    )


def count_arrivals(trips: DataFrame, period: Period) -> DataFrame:
    """Count trips per end station, from any origin, that start strictly within the period."""
    return count_trips(
        filter_not_null(filter_by_period(trips, period.strict()), END), END
    )


def get_top_routes(
    trips: DataFrame, period: Period, length: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the period's top ``length`` routes by trip count."""
    top_routes = top_overall(count_routes(filter_by_period(trips, period)), length)
    return top_routes.select("route_rank", START, END, "trip_count")


def build_user_route_report(
    trips: DataFrame, period: Period, user_id: str | None = None
) -> DataFrame:
    """Return the period's route counts for one user or all users, with current station names.

    Names are derived from all trips, including those of other users and periods. They are
    materialized first so that Spark knows their size and can join them without shuffling the counts.
    """
    filtered_trips = filter_by_period(
        trips if user_id is None else filter_by_user(trips, user_id), period
    )
    report = with_station_names(
        count_user_routes(filtered_trips), materialize(get_current_station_names(trips))
    )
    return report.select(*USER_ROUTES_SCHEMA.names)
