"""Test jobs that reuse the persisted output of earlier jobs."""

from datetime import date

import pytest

from dockroutes.operators.reports import get_top_routes
from dockroutes.periods import Period
from dockroutes.plans import (
    all_sources,
    ingest,
    station_reports,
    top_lists,
    upkeep,
    user_documents,
)
from dockroutes.storage.top_lists import TopListStore
from tests.support import (
    Stopped,
    assert_same_rows,
    time_at,
    list_parquet_files,
    inject_failure_once,
    trip,
    write_table,
)

WINTER = Period(time_at(), time_at(days=59))


def test_range_lists_are_backfilled_and_isolated_from_monthly_lists(spark, tmp_path):
    trips = [
        trip(1, "a", "b"),
        trip(2, "a", "b", start_time=time_at(days=40)),
        trip(3, "b", "a"),
    ]
    trips_path = write_table(tmp_path, "trips", trips)
    store_path = str(tmp_path / "store")
    requests_path = write_table(
        tmp_path, "requests", [(1, "start", "a", None, time_at(), WINTER.end)]
    )
    top_lists.store_requested_lists(
        spark, trips_path, requests_path, WINTER, store_path
    )
    for reused_count in (1, 2):
        result = top_lists.fill_and_merge_lists(
            spark, trips_path, store_path, WINTER, str(tmp_path)
        )
        assert result.metrics == {
            "reused_lists": reused_count,
            "added_lists": 2 - reused_count,
        }
        expected_df = get_top_routes(spark.read.parquet(trips_path), WINTER)
        assert_same_rows(result.rows.select(*expected_df.columns), expected_df)

    monthly_df = top_lists.store_monthly_lists(spark, trips_path, store_path).rows
    expected_monthly = [(date(2024, month, 1), 1) for month in (1, 1, 2)]
    assert_same_rows(monthly_df.select("period_month", "trip_count"), expected_monthly)
    bounds_df = TopListStore(spark, store_path, "start").count_bounds()
    assert_same_rows(bounds_df, [("a", "b", 2, 2, 2), ("b", "a", 1, 1, 1)])


def test_daily_counts_recompute_latest_month_and_reject_earlier_changes(
    spark, tmp_path
):
    def update_counts(*saved_days):
        trips = [
            trip(n, "a", "b", saved_at=time_at(days=day))
            for n, day in enumerate(saved_days)
        ]
        trips_path = write_table(tmp_path / str(len(trips)), "trips", trips)
        counts_df = upkeep.update_daily_counts(
            spark, trips_path, str(tmp_path / "out")
        ).rows
        return counts_df.select("trip_count", "batch_count")

    assert_same_rows(update_counts(0, 40), [(2, 2)])
    assert_same_rows(update_counts(0, 40, 41, 42), [(4, 2)])
    with pytest.raises(ValueError, match="2024-01 have changed"):
        update_counts(0, 1, 40, 41, 42)


def test_report_from_loaded_table_matches_report_from_raw_files(spark, tmp_path):
    lines = [
        f"60,{month}/9/2024 8:00:00,,3,,,,{end}\n"
        for month, end in ("1x", "2x", "2y", "5y")
    ]
    (tmp_path / "trips").write_text("".join(lines))
    (tmp_path / "request").write_text("3,20240101000000,20240229000000")
    trips_path, request_path, table_output_dir, file_output_dir = (
        str(tmp_path / name) for name in ("trips", "request", "a", "b")
    )
    ingest.load_trip_files(spark, trips_path, table_output_dir)
    table_path = tmp_path / "a/lines/outcome=loaded"
    for path in list_parquet_files(table_path / "start_month=2024-05-01"):
        path.write_bytes(b"deliberately not Parquet")
    table_report_df = station_reports.run_table_report(
        spark, str(table_path), "start", "3", WINTER, table_output_dir
    ).rows
    assert_same_rows(table_report_df, [("x", 2, 1, "x: 2"), ("y", 1, 2, "y: 1")])
    file_report_df = station_reports.run_start_station_report(
        spark, trips_path, request_path, file_output_dir
    ).rows
    assert_same_rows(table_report_df, file_report_df)


def test_reloading_source_overwrites_only_its_own_trips(spark, tmp_path):
    documents_path = write_table(
        tmp_path, "user_docs", [(1, "u", time_at(), [(time_at(), "a", "b")])]
    )
    trip_row = trip(1, "a", "b")
    initial_path, reload_path = (
        write_table(tmp_path / str(n), "trips", [trip_row] * n) for n in (5, 2)
    )
    output_dir = str(tmp_path / "out")
    all_sources.run_all_sources_report(
        spark, WINTER, output_dir, trips=initial_path, user_docs=documents_path
    )
    report = all_sources.run_all_sources_report(
        spark, WINTER, output_dir, trips=reload_path
    )
    assert_same_rows(report.rows, [("a", "b", 2, 0, 1, 0, 3, 1)])


def test_document_update_adds_each_trip_exactly_once_after_failure_and_retry(
    spark, tmp_path, monkeypatch
):
    existing_documents = [
        (1, "u", time_at(days=90), [None, (time_at(), "o", "o")]),
        (2, "idle", time_at(), []),
    ]
    trips = [
        trip(n, "a", str(n), user_id="uuv"[n], saved_at=time_at(days=80 - 40 * n))
        for n in range(3)
    ]
    input_paths = write_table(tmp_path, "user_docs", existing_documents), write_table(
        tmp_path, "trips", trips * 2
    )
    store_path = str(tmp_path / "store")
    inject_failure_once(monkeypatch, user_documents, "add_batch", date(2024, 2, 1))
    with pytest.raises(Stopped):
        user_documents.update_user_documents(spark, *input_paths, store_path)
    assert (
        user_documents.update_user_documents(
            spark, *input_paths, store_path
        ).rows.count()
        == 5
    )
    document_df = user_documents.fetch_user_document(spark, store_path, "u").rows
    expected = [
        (entry_no, end, time_at(days=90))
        for entry_no, end in enumerate([None, *"o10"], start=1)
    ]
    assert_same_rows(
        document_df.select("entry_no", "end_station_id", "updated_at"), expected
    )
