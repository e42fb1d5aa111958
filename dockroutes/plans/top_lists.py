"""Jobs that populate, refresh and read the stored top-N route lists for each station."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.functions.times import timestamp_ntz_literal
from dockroutes.operators.counts import (
    rollup_counts,
    count_monthly_routes,
    count_routes,
)
from dockroutes.operators.filters import filter_by_period, filter_complete_routes
from dockroutes.operators.ranking import DEFAULT_TOP_N
from dockroutes.periods import Period
from dockroutes.results import JobResult, finish_job
from dockroutes.schemas import ROUTE, START
from dockroutes.sources.tables import read_table
from dockroutes.storage import files
from dockroutes.storage.scratch import materialize, materialize_with_metrics
from dockroutes.storage.top_lists import STATION_COLUMN_BY_KIND, TopListStore


def _count_routes_by_month(trips: DataFrame) -> DataFrame:
    """Count trips per route and month, with the month's first day as the ``period`` string."""
    period = F.col("period_month").cast("string").alias("period")
    return count_monthly_routes(trips).select(period, *ROUTE, "trip_count")


def _with_period_month(df: DataFrame) -> DataFrame:
    return df.select(F.col("period").cast("date").alias("period_month"), "*").drop(
        "period"
    )


def count_routes_in_period(trips: DataFrame, period: Period) -> DataFrame:
    """Count trips per route in a period and add the period label used by :class:`TopListStore`."""
    return count_routes(filter_by_period(trips, period)).withColumn(
        "period", F.lit(period.label)
    )


def store_monthly_lists(
    spark: SparkSession,
    trips: str,
    store: str,
    kind: str = "start",
    length: int = DEFAULT_TOP_N,
    saved_before: datetime | None = None,
) -> JobResult:
    """Store the monthly top routes for each start or end station.

    If ``saved_before`` is set, count only trips saved before it; a later refresh handles the rest.
    """
    list_store = TopListStore(spark, files.require_output(store), kind)
    if saved_before:
        all_trips = read_table(spark, trips, "trips", "saved_at")
        trips_df = all_trips.filter(
            F.col("saved_at") < timestamp_ntz_literal(saved_before)
        )
    else:
        trips_df = read_table(spark, trips, "trips")
    list_store.save(_count_routes_by_month(trips_df), length)
    return finish_job(f"monthly {kind} lists", _with_period_month(list_store.read()))


def refresh_monthly_lists(
    spark: SparkSession,
    trips: str,
    store: str,
    saved_since: datetime,
    kind: str = "start",
    length: int = DEFAULT_TOP_N,
) -> JobResult:
    """Recompute the list for each month and station with trips saved since ``saved_since``.

    The result marks each route in the old or new store as ``added``, ``dropped``, ``changed`` or
    ``same``. Other lists are not modified, and the refresh is idempotent.
    """
    list_store = TopListStore(spark, files.require_output(store), kind)
    trips_df = read_table(spark, trips, "trips", "saved_at")
    join_keys = ["period", list_store.station]
    incremental_counts = _count_routes_by_month(
        trips_df.filter(F.col("saved_at") >= timestamp_ntz_literal(saved_since))
    )
    affected_keys, metrics = materialize_with_metrics(
        incremental_counts.select(*join_keys).distinct(), first=F.min("period")
    )

    def read_counts_as(alias: str) -> DataFrame:
        return list_store.read().select(
            "period", *ROUTE, F.col("trip_count").alias(alias)
        )

    old_counts_snapshot = materialize(read_counts_as("old_count"))
    if metrics["first"]:
        recent_trips = filter_by_period(
            trips_df, Period(datetime.fromisoformat(metrics["first"]), datetime.max)
        )
        list_store.save(
            _count_routes_by_month(recent_trips).join(
                affected_keys, join_keys, "left_semi"
            ),
            length,
        )

    old_count = F.col("old_count")
    new_count = F.col("new_count")
    change_kind = (
        F.when(old_count.isNull(), "added")
        .when(new_count.isNull(), "dropped")
        .when(old_count != new_count, "changed")
        .otherwise("same")
    )
    changes = old_counts_snapshot.join(
        read_counts_as("new_count"), ["period", *ROUTE], "full"
    )
    return finish_job(
        "list refresh",
        _with_period_month(changes.withColumn("change_kind", change_kind)),
    )


def merge_monthly_lists(
    spark: SparkSession, trips: str, store: str, length: int = DEFAULT_TOP_N
) -> JobResult:
    """Merge the stored start-station lists into the overall top routes for each month.

    Trips are read only to validate that every start station has a list; the job fails otherwise.
    """
    monthly_counts = _count_routes_by_month(read_table(spark, trips, "trips"))
    top_routes = TopListStore(spark, store, "start").overall_top(monthly_counts, length)
    return finish_job("list merge", _with_period_month(top_routes))


def store_requested_lists(
    spark: SparkSession, trips: str, requests: str, period: Period, store: str
) -> JobResult:
    """Store the lists requested for exactly this period, and report the lists still missing."""
    files.require_output(store)
    trips_df = read_table(spark, trips, "trips", for_period=period)
    counts = materialize(count_routes_in_period(trips_df, period))
    period_requests = read_table(spark, requests, "requests").filter(
        (F.col("time_start") == timestamp_ntz_literal(period.start))
        & (F.col("time_end") == timestamp_ntz_literal(period.end))
    )

    def store_and_find_missing(kind: str) -> DataFrame:
        list_store = TopListStore(spark, store, kind, "range")
        matching_requests = period_requests.filter(F.col("job_name") == kind)
        list_store.save(
            counts.join(
                matching_requests,
                F.col(list_store.station) == F.col("station_id"),
                "left_semi",
            )
        )
        return list_store.missing(
            rollup_counts(counts, "period", list_store.station)
        ).select(
            F.lit(kind).alias("list_kind"),
            F.col(list_store.station).alias("station_id"),
            "trip_count",
        )

    missing_start_lists, missing_end_lists = map(
        store_and_find_missing, STATION_COLUMN_BY_KIND
    )
    return finish_job(
        "requested lists", missing_start_lists.unionByName(missing_end_lists)
    )


def fill_and_merge_lists(
    spark: SparkSession,
    trips: str,
    store: str,
    period: Period,
    output: str,
    length: int = DEFAULT_TOP_N,
) -> JobResult:
    """Backfill a period's missing start-station lists, then merge all lists into its top routes.

    Stations that had no list are written to ``<output>/missing`` and the result to
    ``<output>/top``. Only those stations' routes are counted, so a rerun adds only the lists that
    are still missing.
    """
    files.require_output(output)
    list_store = TopListStore(spark, files.require_output(store), "start", "range")
    trips_df = filter_complete_routes(
        filter_by_period(read_table(spark, trips, "trips", for_period=period), period)
    )
    required_keys, metrics = materialize_with_metrics(
        trips_df.select(F.lit(period.label).alias("period"), START).distinct(),
        lists=F.count("*"),
    )
    missing_stations = files.save_table(
        list_store.missing(required_keys, length).select(START), f"{output}/missing"
    )
    if added_count := missing_stations.count():
        list_store.save(
            count_routes_in_period(
                trips_df.join(missing_stations, START, "left_semi"), period
            ),
            length,
        )

    job_metrics = {
        "reused_lists": metrics["lists"] - added_count,
        "added_lists": added_count,
    }
    top_routes = (
        list_store.overall_top(required_keys, length)
        .join(missing_stations.withColumn("list_source", F.lit("added")), START, "left")
        .select("route_rank", *ROUTE, "trip_count", "list_source")
        .fillna("reused", "list_source")
        .withColumns(
            {name: F.lit(count).cast("long") for name, count in job_metrics.items()}
        )
    )
    return finish_job(
        "list fill and merge",
        files.save_table(top_routes, f"{output}/top"),
        **job_metrics,
    )
