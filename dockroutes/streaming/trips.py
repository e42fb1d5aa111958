"""Streaming jobs that ingest trips and incrementally update counts, rankings and request results."""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dockroutes.functions.times import epoch_seconds, timestamp_ntz_literal
from dockroutes.operators.counts import rollup_counts, count_daily_routes, count_routes
from dockroutes.operators.filters import filter_complete_routes, with_start_month
from dockroutes.operators.ranking import DEFAULT_TOP_N, top_n_per_group
from dockroutes.operators.requests import answer_station_requests
from dockroutes.schemas import (
    DATE,
    END,
    LOADED_TRIPS_SCHEMA,
    LONG,
    RANKED_ROUTES_SCHEMA,
    ROUTE,
    START,
    START_MONTH,
    TEXT,
    TIME,
    TRIPS_SCHEMA,
    extend_schema,
    build_schema,
)
from dockroutes.sources.trip_files import parse_trip_lines
from dockroutes.storage import files
from dockroutes.storage.scratch import materialize, materialize_with_metrics
from dockroutes.storage.table import MonthlyTable
from dockroutes.streaming.batches import BatchLog, MergeOnReadTable
from dockroutes.streaming.job import MicroBatchJob, StreamJob

DEDUPLICATED_TRIPS_SCHEMA = build_schema(
    trip_id=LONG,
    user_id=TEXT,
    start_time=TIME,
    start_station_id=TEXT,
    end_station_id=TEXT,
    saved_at=TIME,
)
ROUTE_TOTALS_SCHEMA = build_schema(
    start_station_id=TEXT,
    end_station_id=TEXT,
    trip_count=LONG,
    first_start=TIME,
    last_start=TIME,
)
REQUEST_RESULTS_SCHEMA = build_schema(
    request_id=LONG, end_station_id=TEXT, trip_count=LONG
)
DAILY_COUNTS_SCHEMA = build_schema(
    trip_date=DATE, start_station_id=TEXT, end_station_id=TEXT, trip_count=LONG
)
TRENDING_ROUTES_SCHEMA = build_schema(
    window_start=DATE,
    route_rank=LONG,
    start_station_id=TEXT,
    end_station_id=TEXT,
    trip_count=LONG,
)


class TripIngestionJob(StreamJob):
    """Parse a stream of CSV lines and append the trips to a route table exactly once.

    The table is partitioned by ``start_month``. Malformed lines are skipped and counted, and the
    count is included in each batch's progress report. The job is stateless, so late trips are
    never dropped.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        reject_reason = F.col("reject_reason")
        parsed_df = parse_trip_lines(stream).observe(
            "lines", F.count(reject_reason).alias("rejected_lines")
        )
        trips_df = with_start_month(
            parsed_df.filter(reject_reason.isNull()).select(*LOADED_TRIPS_SCHEMA.names)
        )
        writer = trips_df.writeStream.format("parquet").partitionBy(START_MONTH)
        return writer.option("path", f"{self.output}/routes")

    def rows(self) -> DataFrame:
        partitioned_schema = extend_schema(LOADED_TRIPS_SCHEMA, start_month=DATE)
        return files.read_parquet_if_exists(
            self.spark, f"{self.output}/routes", partitioned_schema
        ).drop(START_MONTH)


class TripDeduplicationJob(MicroBatchJob):
    """Append deduplicated trips, regardless of how often or how late they are redelivered.

    Each batch is anti-joined against the target table, so there is no streaming state to grow or
    expire. Duplicates have the same ``saved_at``, so only rows in the batch's time range are checked.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = extend_schema(DEDUPLICATED_TRIPS_SCHEMA, saved_second=LONG)
        self.table = MonthlyTable(spark, f"{output}/trips", schema, "saved_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        time_range = batch_df.agg(F.min("saved_at"), F.max("saved_at")).first()
        if None in tuple(time_range):
            return
        # Spark can prune Parquet row groups on a numeric column, but not on TIMESTAMP_NTZ.
        in_range = F.col("saved_second").between(
            *(epoch_seconds(timestamp_ntz_literal(t)) for t in time_range)
        )
        existing_df = self.table.read_between(*time_range).filter(in_range)
        new_df = (
            batch_df.select(*DEDUPLICATED_TRIPS_SCHEMA.names)
            .distinct()
            .join(existing_df, "trip_id", "left_anti")
        )
        self.table.append(
            new_df.withColumn("saved_second", epoch_seconds(F.col("saved_at")))
        )

    def rows(self) -> DataFrame:
        return self.table.read().drop("saved_second")


class RouteTotalsJob(MicroBatchJob):
    """Maintain the running trip count and first and last start times, with one state row per route."""

    keeps_state = True

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.table = MergeOnReadTable(
            spark, f"{output}/totals", ROUTE_TOTALS_SCHEMA, ROUTE
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_complete_routes(stream)
            .groupBy(*ROUTE)
            .agg(
                F.count("*").alias("trip_count"),
                F.min("start_time").alias("first_start"),
                F.max("start_time").alias("last_start"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)

    def rows(self) -> DataFrame:
        return self.table.read()


class TopRoutesJob(MicroBatchJob):
    """Maintain the top N routes by trip count for each start station.

    Spark keeps every route's total in state and emits only updated routes. Counts never decrease,
    so a station's new top N can only contain routes from its previous top N and the updated routes.
    """

    keeps_state = True

    def __init__(
        self, spark: SparkSession, output: str, length: int = DEFAULT_TOP_N
    ) -> None:
        super().__init__(spark, output)
        self.length = length
        self.table = MergeOnReadTable(
            spark, f"{output}/lists", RANKED_ROUTES_SCHEMA, [START, "route_rank"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_routes(stream)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df, self.spark)
        previous_df = self.table.read(batch_id)
        affected_df = previous_df.join(
            updates_df.select(START).distinct(), START, "left_semi"
        )
        candidates_df = affected_df.drop("route_rank").unionByName(updates_df)
        latest_counts_df = candidates_df.groupBy(*ROUTE).agg(
            F.max("trip_count").alias("trip_count")
        )
        self.table.write(
            materialize(top_n_per_group(latest_counts_df, [START], self.length)),
            batch_id,
        )

    def rows(self) -> DataFrame:
        return self.table.read()


class StationRequestsJob(MicroBatchJob):
    """Maintain the results for a static table of start-station requests.

    Each batch's results are computed independently and added to the stored results idempotently,
    keyed by batch ID.
    """

    def __init__(self, spark: SparkSession, output: str, requests: DataFrame) -> None:
        super().__init__(spark, output)
        self.requests = requests
        self.table = MergeOnReadTable(
            spark,
            f"{output}/answers",
            REQUEST_RESULTS_SCHEMA,
            ["request_id", END],
            additive=True,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        results_df = answer_station_requests(batch_df, self.requests, ["start"]).select(
            "request_id", F.col("far_station_id").alias(END), "trip_count"
        )
        self.table.write(results_df, batch_id)

    def rows(self) -> DataFrame:
        return self.table.read()


class TrendingRoutesJob(MicroBatchJob):
    """Maintain the top N routes for each sliding window of ``days`` calendar days.

    Trips are added to daily counts, which are used to re-rank the windows affected by each batch.
    A trip saved more than ``lateness`` after its start is written to ``late`` instead. Lateness is
    evaluated per trip, so clock skew in other records cannot cause valid trips to be excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        days: int = 7,
        lateness: timedelta = timedelta(hours=48),
        length: int = DEFAULT_TOP_N,
    ) -> None:
        super().__init__(spark, output)
        self.days = days
        self.lateness = lateness
        self.length = length
        self.daily = MonthlyTable(
            spark, f"{output}/daily", DAILY_COUNTS_SCHEMA, "trip_date"
        )
        self.lists = MonthlyTable(
            spark, f"{output}/lists", TRENDING_ROUTES_SCHEMA, "window_start"
        )
        self.late = BatchLog(spark, f"{output}/late", TRIPS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_complete_routes(stream, "start_time")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.col("saved_at") > F.col("start_time") + self.lateness
        self.late.append(batch_df.filter(is_late).hint("rebalance"), batch_id)
        trip_date = F.col("trip_date")
        counts_df, date_range = materialize_with_metrics(
            count_daily_routes(batch_df.filter(~is_late)),
            first=F.min(trip_date),
            last=F.max(trip_date),
        )
        min_date = date_range["first"]
        max_date = date_range["last"]
        if min_date is None:
            return
        self.daily.add(counts_df, ["trip_date", *ROUTE], f"batch-{batch_id}")

        max_offset = timedelta(days=self.days - 1)
        windows_df = (
            self.daily.read_between(min_date - max_offset, max_date + max_offset)
            .withColumn("days_in", F.explode(F.lit(list(range(self.days)))))
            .withColumn("window_start", F.date_sub(trip_date, "days_in"))
            .filter(F.col("window_start").between(min_date - max_offset, max_date))
        )
        totals_df = rollup_counts(windows_df, "window_start", *ROUTE)
        self.lists.upsert(
            top_n_per_group(totals_df, ["window_start"], self.length), ["window_start"]
        )

    def rows(self) -> DataFrame:
        return self.lists.read()

    def metrics(self) -> dict[str, Any]:
        return {"late_rows": self.late.read().count()}
