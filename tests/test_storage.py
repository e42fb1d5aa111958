from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from dockroutes.graph.network import iterate_until_converged
from dockroutes.schemas import DATE, LONG, TEXT, build_schema
from dockroutes.storage import files, scratch
from dockroutes.storage.table import (
    BucketedTable,
    MonthlyTable,
    PartitionedTable,
    IncompleteTableError,
)
from dockroutes.storage.top_lists import IncompleteStoreError, TopListStore
from tests.support import (
    Stopped,
    assert_same_rows,
    list_parquet_files,
    create_df,
    inject_failure_once,
)

COUNTS_SCHEMA = build_schema(day=DATE, station=TEXT, trip_count=LONG)
KEYS = ["day", "station"]
JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)
ROUTE_COUNTS_SCHEMA = build_schema(
    period=TEXT, start_station_id=TEXT, end_station_id=TEXT, trip_count=LONG
)


@pytest.fixture
def table(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), COUNTS_SCHEMA, "day")
    table.add(
        create_df(spark, COUNTS_SCHEMA, [(JANUARY, "a", 1), (FEBRUARY, "a", 2)]),
        KEYS,
        "first",
    )
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), COUNTS_SCHEMA, "day")
    assert (table.exists(), table.read().columns, table.read().count()) == (
        False,
        COUNTS_SCHEMA.names,
        0,
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, table):
    january_files = list_parquet_files(tmp_path / "rows/part=2024-01-01")
    table.upsert(
        create_df(spark, COUNTS_SCHEMA, [(FEBRUARY, "a", 7), (FEBRUARY, "b", 1)]), KEYS
    )
    assert_same_rows(
        table.read(), [(JANUARY, "a", 1), (FEBRUARY, "a", 7), (FEBRUARY, "b", 1)]
    )
    assert (
        january_files
        and list_parquet_files(tmp_path / "rows/part=2024-01-01") == january_files
    )
    assert_same_rows(table.read_between(date(2024, 1, 2), JANUARY), [(JANUARY, "a", 1)])


def test_add_is_idempotent_per_change_id(spark, table):
    updates_df = create_df(spark, COUNTS_SCHEMA, [(JANUARY, "a", 10)])
    applied = [
        table.add(updates_df, KEYS, change_id)
        for change_id in ("second", "second", "first")
    ]
    assert applied == [True, False, False]
    assert_same_rows(table.read(), [(JANUARY, "a", 11), (FEBRUARY, "a", 2)])


@pytest.mark.parametrize("step", ["_stage", "_publish", "_record"])
def test_merge_applies_exactly_once_after_failure_at_any_step(
    spark, table, monkeypatch, step
):
    updates_df = create_df(spark, COUNTS_SCHEMA, [(JANUARY, "a", 10)])
    inject_failure_once(monkeypatch, PartitionedTable, step)
    with pytest.raises(Stopped):
        table.add(updates_df, KEYS, "second")
    table.add(updates_df, KEYS, "second")
    assert_same_rows(table.read(), [(JANUARY, "a", 11), (FEBRUARY, "a", 2)])


def test_retry_restores_partition_corrupted_during_publish(
    spark, tmp_path, table, monkeypatch
):
    updates_df = create_df(spark, COUNTS_SCHEMA, [(JANUARY, "b", 10)])
    inject_failure_once(monkeypatch, PartitionedTable, "_publish")
    with pytest.raises(Stopped):
        table.add(updates_df, KEYS, "second")
    for path in list_parquet_files(tmp_path / "rows/part=2024-01-01"):
        path.write_bytes(b"")
    table.add(updates_df, KEYS, "second")
    assert_same_rows(
        table.read(), [(JANUARY, "a", 1), (JANUARY, "b", 10), (FEBRUARY, "a", 2)]
    )


def test_read_raises_until_failed_overwrite_is_retried(spark, table, monkeypatch):
    df = create_df(spark, COUNTS_SCHEMA, [(JANUARY, "z", 9)])
    inject_failure_once(monkeypatch, files, "write_table")
    with pytest.raises(Stopped):
        table.overwrite(df)
    with pytest.raises(IncompleteTableError):
        table.read()
    table.overwrite(df)
    assert_same_rows(table.read(), df)


def test_iteration_retains_only_latest_state(spark):
    with scratch.scratch_scope(spark):
        final_df = iterate_until_converged(
            spark.range(1), lambda df: df.selectExpr("id + 1 id"), F.col("id") < 30
        )
        scope_dir = Path(urlparse(final_df.inputFiles()[0]).path).parents[1]
        assert len(list(scope_dir.iterdir())) == 1


def test_lookup_reads_one_bucket_using_stored_bucket_count(spark, tmp_path):
    rows = [(JANUARY, f"s{i}", i) for i in range(40)]
    BucketedTable(spark, str(tmp_path), COUNTS_SCHEMA, "station", 5).overwrite(
        create_df(spark, COUNTS_SCHEMA, rows)
    )
    stored_row = (
        spark.read.parquet(str(tmp_path / "rows")).filter("station = 's7'").first()
    )
    for path in list_parquet_files(tmp_path / "rows"):
        if path.parent.name != f"part={stored_row.part}":
            path.write_bytes(b"deliberately not Parquet")

    reopened = BucketedTable(spark, str(tmp_path), COUNTS_SCHEMA, "station", buckets=64)
    assert_same_rows(reopened.fetch_one("s7"), [rows[7]])
    assert_same_rows(
        reopened.fetch(create_df(spark, COUNTS_SCHEMA, [rows[7], rows[7], {}])),
        [rows[7]],
    )


def test_write_table_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    notes_path = tmp_path / "report/notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError):
        files.write_table(spark.range(1), str(notes_path.parent))
    assert notes_path.read_text() == "keep"


def test_truncated_marker_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "marker").write_text('"batch-1')
    assert files.read_marker(spark, str(tmp_path / "marker")) is None


def test_scratch_tables_use_shared_dir_and_are_cleaned_up_per_scope(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_path = get_file_path(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        inner_path = get_file_path(scratch.materialize(spark.range(3)))
        assert inner_path.exists()
    assert outer_path.is_relative_to(urlparse(scratch.get_shared_dir(spark)).path)
    assert outer_path.exists() and not inner_path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_saving_one_top_list_leaves_others_unchanged(spark, tmp_path):
    start_store, end_store = (
        TopListStore(spark, str(tmp_path), kind) for kind in ("start", "end")
    )
    other_rows = [("01", "017", "x", 1), ("01", "17 ", "x", 2), ("1", "17", "x", 3)]
    initial_df = create_df(
        spark,
        ROUTE_COUNTS_SCHEMA,
        [*other_rows, ("01", "17", "x", 4), ("01", "17", "y", 4)],
    )
    start_store.save(initial_df, length=2)
    end_store.save(initial_df, length=1)

    replacement_rows = [("01", "17", end, 5) for end in ("3", "12", "y")]
    start_store.save(create_df(spark, ROUTE_COUNTS_SCHEMA, replacement_rows), length=2)
    assert_same_rows(
        start_store.read(),
        [
            *((*row, 1, 2) for row in other_rows),
            ("01", "17", "12", 5, 1, 2),
            ("01", "17", "3", 5, 2, 2),
        ],
    )
    assert_same_rows(
        end_store.read("01"), [("01", "17", "x", 4, 1, 1), ("01", "17", "y", 4, 1, 1)]
    )


def test_overall_top_raises_if_any_list_is_missing_or_too_short(spark, tmp_path):
    store = TopListStore(spark, str(tmp_path), "start")
    counts_df = create_df(
        spark,
        ROUTE_COUNTS_SCHEMA,
        [("p", "a", "x", 5), ("p", "a", "y", 4), ("p", "b", "x", 3)],
    )
    store.save(counts_df.filter("start_station_id = 'a'"), length=2)
    with pytest.raises(IncompleteStoreError, match="'b' in p") as exc_info:
        store.overall_top(counts_df, 2)
    assert_same_rows(exc_info.value.missing, [("p", "b")])
    assert_same_rows(spark.read.json(str(exc_info.value).split()[-1]), [("p", "b")])

    store.save(counts_df.filter("start_station_id = 'b'"), length=2)
    assert_same_rows(
        store.overall_top(counts_df, 2),
        [("p", "a", "x", 5, 1, 2), ("p", "a", "y", 4, 2, 2)],
    )
    with pytest.raises(IncompleteStoreError):
        store.overall_top(counts_df, 3)
