"""Incrementally update each user's route document as trips are saved.

A document is stored as one row per entry, bucketed and sorted by user. Adding a trip therefore
writes one row without modifying other documents, and a shared account's document does not have to
fit in a single task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockroutes.functions.times import month_of
from dockroutes.operators.filters import filter_not_null, deduplicate_trips
from dockroutes.operators.ordered import OrderedGroups
from dockroutes.operators.riders import latest_documents
from dockroutes.operators.skew import prepare_skew_join_lookup
from dockroutes.plans.user_reports import estimate_num_buckets
from dockroutes.results import JobResult, finish_job
from dockroutes.schemas import DATE, LONG, ROUTE, TEXT, TIME, build_schema
from dockroutes.sources.tables import read_table
from dockroutes.storage import files
from dockroutes.storage.scratch import materialize_with_metrics, release_scratch_tables
from dockroutes.storage.table import DEFAULT_BUCKETS, BucketedTable

# An entry has either a ``place`` (its index in the original document) or a ``trip_id`` and
# ``batch``. A row with neither is a placeholder that preserves an empty document's ``updated_at``.
ENTRIES = build_schema(
    user_id=TEXT,
    place=LONG,
    trip_id=LONG,
    batch=DATE,
    start_time=TIME,
    start_station_id=TEXT,
    end_station_id=TEXT,
    updated_at=TIME,
)


def get_document_store(
    spark: SparkSession, store: str, buckets: int = DEFAULT_BUCKETS
) -> BucketedTable:
    """Return the table of document entries, bucketed by user."""
    return BucketedTable(spark, store, ENTRIES, "user_id", buckets)


def _number_document_entries(entries: DataFrame) -> DataFrame:
    """Number each document's entries in list order and add the document's ``updated_at``."""
    latest_updates = entries.groupBy("user_id").agg(
        F.max("updated_at").alias("updated_at")
    )
    route_entries = entries.filter(
        F.col("place").isNotNull() | F.col("trip_id").isNotNull()
    )
    sort_columns = ["batch", "place", "updated_at", "trip_id"]
    numbered_entries = (
        OrderedGroups.of(route_entries, ["user_id"], sort_columns)
        .with_row_number("entry_no")
        .rows()
    )
    output_entries = numbered_entries.select(
        "user_id", "entry_no", "start_time", *ROUTE
    )
    return output_entries.join(prepare_skew_join_lookup(latest_updates), "user_id")


def add_batch(table: BucketedTable, entries: DataFrame, batch: date) -> None:
    """Append a monthly batch's entries, skipping trips already stored for that batch."""
    in_batch = F.col("batch") == batch
    table.append(
        entries.filter(in_batch).join(
            table.read().filter(in_batch), "trip_id", "left_anti"
        )
    )


def update_user_documents(
    spark: SparkSession, user_docs: str, trips: str, store: str
) -> JobResult:
    """Append saved trips to their users' documents, batched by calendar month of ``saved_at``.

    The first run initializes the store with each user's latest document. A document is created for
    any user without one. Trips are deduplicated and appends are idempotent, so an interrupted run
    can safely be retried.
    """
    table = get_document_store(
        spark, files.require_output(store), estimate_num_buckets(spark, trips)
    )
    trips_df = filter_not_null(
        read_table(spark, trips, "trips", "trip_id", "user_id", "saved_at"), "user_id"
    )
    if not table.exists():
        documents = latest_documents(read_table(spark, user_docs, "user_docs"))
        initial_entries = documents.select(
            "*", F.posexplode_outer("routes").alias("place", "entry")
        )
        table.overwrite(
            initial_entries.select("user_id", "place", "entry.*", "updated_at").to(
                ENTRIES
            )
        )

    saved_at = F.col("saved_at")
    metadata_columns = saved_at.alias("updated_at"), month_of(saved_at).alias("batch")
    new_entries = deduplicate_trips(
        trips_df, "user_id", "start_time", *ROUTE, *metadata_columns
    ).to(ENTRIES)
    new_entries, metrics = materialize_with_metrics(
        new_entries.sortWithinPartitions("batch"), all=F.collect_set("batch")
    )
    for batch in sorted(metrics["all"]):
        add_batch(table, new_entries, batch)
    release_scratch_tables(new_entries)
    return finish_job(
        "user documents",
        _number_document_entries(table.read()),
        batches=len(metrics["all"]),
    )


def fetch_user_document(spark: SparkSession, store: str, user_id: str) -> JobResult:
    """Fetch one user's document entries in list order, reading only that user's bucket."""
    table = get_document_store(spark, store)
    if not table.exists():
        raise FileNotFoundError(f"There are no stored documents in {store}")
    return finish_job(
        "user document",
        _number_document_entries(table.fetch_one(user_id)).orderBy("entry_no"),
    )
