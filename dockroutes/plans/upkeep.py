"""Jobs that incrementally update derived tables as trips are saved."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from dockroutes.functions.times import month_of
from dockroutes.operators.counts import rollup_counts, count_daily_routes
from dockroutes.operators.sketches import build_monthly_rider_summaries
from dockroutes.operators.stations import (
    get_current_station_names,
    merge_station_register,
)
from dockroutes.results import JobResult, finish_job
from dockroutes.schemas import (
    DATE,
    LONG,
    ROUTE,
    START,
    STATIONS_SCHEMA,
    TEXT,
    build_schema,
)
from dockroutes.sources.tables import read_table
from dockroutes.storage import files
from dockroutes.storage.scratch import materialize, materialize_with_metrics
from dockroutes.storage.table import BucketedTable, MonthlyTable

DAILY_ROUTE_COUNTS_SCHEMA = build_schema(
    trip_date=DATE,
    start_station_id=TEXT,
    end_station_id=TEXT,
    trip_count=LONG,
    batch_count=LONG,
    last_batch=DATE,
    last_count=LONG,
)
RIDER_SUMMARIES_SCHEMA = build_schema(
    start_station_id=TEXT, period_month=DATE, trip_count=LONG, riders=BinaryType()
)


def get_daily_count_table(spark: SparkSession, output: str) -> MonthlyTable:
    """Return the daily route count table, which tracks each row's batch count and latest batch."""
    return MonthlyTable(spark, output, DAILY_ROUTE_COUNTS_SCHEMA, "trip_date")


def merge_batch(
    table: MonthlyTable, daily_counts: DataFrame, batch: date, trips: int
) -> bool:
    """Merge a batch's daily route counts into the table, including late-arriving trips.

    ``trips`` is the number of trips in the batch. Only the affected month partitions are rewritten.
    Returns False if the batch was already merged and is unchanged. If the latest batch has grown,
    its contribution to each row, stored as ``last_count``, is replaced. Any other change to a
    merged batch's trip count raises ValueError.
    """
    change_id = f"{batch}_{trips:020}"
    applied_ids = table.applied_changes()
    if change_id in applied_ids:
        return False
    if (
        any(applied_id.startswith(str(batch)) for applied_id in applied_ids)
        and change_id < applied_ids[-1]
    ):
        raise ValueError(
            f"The trips saved in {batch:%Y-%m} have changed; count into a new folder"
        )

    def merge_counts(existing_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
        is_reprocessed = (F.col("last_batch") == batch).cast("long")
        rollback_columns = {
            "trip_count": F.col("trip_count") - is_reprocessed * F.col("last_count"),
            "batch_count": F.col("batch_count") - is_reprocessed,
            "last_count": (1 - is_reprocessed) * F.col("last_count"),
        }
        latest_batch = F.max(F.struct("last_batch", "last_count"))
        return (
            existing_counts.withColumns(rollback_columns)
            .unionByName(new_counts)
            .groupBy("trip_date", *ROUTE)
            .agg(
                *(F.sum(name).alias(name) for name in ("trip_count", "batch_count")),
                *(
                    latest_batch[name].alias(name)
                    for name in ("last_batch", "last_count")
                ),
            )
        )

    lineage_columns = {
        "batch_count": F.lit(1).cast("long"),
        "last_batch": F.lit(batch),
        "last_count": F.col("trip_count"),
    }
    return table.merge(
        daily_counts.withColumns(lineage_columns), merge_counts, change_id
    )


def update_daily_counts(
    spark: SparkSession, trips: str, output: str, open_month: date | None = None
) -> JobResult:
    """Merge pending batches into the daily counts in order, one per calendar month of ``saved_at``.

    The latest month is reprocessed whenever it has grown. If ``open_month`` is set, that date's
    month and all later months are deferred to another run. Trips are read once for all batches.
    """
    table = get_daily_count_table(spark, files.require_output(output))
    trips_df = read_table(spark, trips, "trips", "saved_at")
    counts = materialize(
        count_daily_routes(trips_df, month_of(F.col("saved_at")).alias("batch"))
    )
    cutoff_month = open_month.replace(day=1) if open_month else date.max
    batches = rollup_counts(counts, "batch").filter(F.col("batch") < cutoff_month)
    merge_results = [
        merge_batch(
            table,
            counts.filter(F.col("batch") == month).drop("batch"),
            month,
            trip_count,
        )
        for month, trip_count in sorted(batches.collect())
    ]
    return finish_job(
        "daily counts",
        table.read().drop("last_count"),
        merged_batches=sum(merge_results),
    )


def get_station_register_table(spark: SparkSession, output: str) -> BucketedTable:
    """Return the table that stores a copy of the station register."""
    return BucketedTable(spark, output, STATIONS_SCHEMA, "station_id", buckets=1)


def update_register(
    spark: SparkSession, trips: str, stations: str, output: str
) -> JobResult:
    """Upsert station names from trips into a stored copy of the station register.

    The copy is created on the first run. The result contains each stored station with its
    ``old_name`` and ``change_kind``.
    """
    table = get_station_register_table(spark, files.require_output(output))
    if not table.exists():
        table.overwrite(read_table(spark, stations, "stations"))
    change_kind = F.col("change_kind")
    changes, metrics = materialize_with_metrics(
        merge_station_register(
            table.read(), get_current_station_names(read_table(spark, trips, "trips"))
        ),
        inserted=F.count_if(change_kind == "inserted"),
        renamed=F.count_if(change_kind == "renamed"),
    )
    table.upsert(
        changes.filter(change_kind != "unchanged").select(*STATIONS_SCHEMA.names),
        ["station_id"],
    )
    report = table.read().join(
        changes.select("station_id", "old_name", change_kind), "station_id"
    )
    return finish_job("register update", report, **metrics)


def store_rider_summaries(spark: SparkSession, trips: str, output: str) -> JobResult:
    """Upsert a distinct-user sketch for each start station and month present in the trips."""
    table = MonthlyTable(
        spark, files.require_output(output), RIDER_SUMMARIES_SCHEMA, "period_month"
    )
    summaries = build_monthly_rider_summaries(
        read_table(spark, trips, "trips", "user_id")
    )
    table.upsert(summaries, [START, "period_month"])
    return finish_job("rider summaries", table.read())
