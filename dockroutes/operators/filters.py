"""Trip filters written to support predicate pushdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.functions.times import month_of, timestamp_ntz_literal
from dockroutes.periods import Period
from dockroutes.schemas import END, ROUTE, START, START_MONTH


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def filter_complete_routes(trips: DataFrame, *columns: str) -> DataFrame:
    """Keep trips where both station IDs and all additional ``columns`` are non-null."""
    return filter_not_null(trips, *ROUTE, *columns)


def deduplicate_trips(trips: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``trip_id`` and ``columns``, dropping duplicate deliveries of a trip.

    Duplicates are identical in every column, so only the selected columns need to be compared and
    shuffled.
    """
    return trips.select("trip_id", *columns).distinct()


def with_start_month(trips: DataFrame) -> DataFrame:
    """Add the ``start_month`` partition column used by stored trip tables."""
    return trips.withColumn(START_MONTH, month_of(F.col("start_time")))


def filter_by_period(trips: DataFrame, period: Period) -> DataFrame:
    """Keep trips that start within the period.

    Spark does not use Parquet statistics for ``timestamp_ntz`` columns, so other months are pruned
    only if the table is partitioned by ``start_month``.
    """
    if START_MONTH in trips.columns:
        month_bounds = (
            month_of(timestamp_ntz_literal(bound))
            for bound in (period.start, period.end)
        )
        trips = trips.filter(F.col(START_MONTH).cast("date").between(*month_bounds))
    return trips.filter(period.encloses(F.col("start_time")))


def filter_by_start_station(trips: DataFrame, station_id: str) -> DataFrame:
    """Keep trips that start at the given station."""
    return trips.filter(F.col(START) == station_id)


def filter_by_end_station(trips: DataFrame, station_id: str) -> DataFrame:
    """Keep trips that end at the given station."""
    return trips.filter(F.col(END) == station_id)


def filter_by_user(trips: DataFrame, user_id: str) -> DataFrame:
    """Keep trips taken by the given user."""
    return trips.filter(F.col("user_id") == user_id)


def filter_by_parameters(
    trips: DataFrame,
    column: str,
    value_df: DataFrame,
    start_df: DataFrame,
    end_df: DataFrame,
) -> DataFrame:
    """Keep trips where ``column`` equals a value and the start time is within inclusive bounds.

    The value and bounds are single-value DataFrames used as scalar subqueries. An empty one matches
    nothing, and Spark fails the query if one has multiple rows.
    """
    in_bounds = F.col("start_time").between(start_df.scalar(), end_df.scalar())
    return trips.filter((F.col(column) == value_df.scalar()) & in_bounds)
