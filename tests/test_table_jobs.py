"""Tests for idempotency, failure recovery and validation in batch jobs that read tables."""

import json
from datetime import date

import pytest

from dockroutes.periods import Period
from dockroutes.plans import (
    period_reports,
    returns,
    route_keys,
    top_lists,
    upkeep,
    user_reports,
)
from dockroutes.schemas import ROUTE, TEXT, TIME, build_schema
from dockroutes.storage import files
from dockroutes.storage.steps import IncompleteOutputError, read_completed_output
from dockroutes.storage.top_lists import IncompleteStoreError
from tests.support import (
    Stopped,
    assert_same_rows,
    time_at,
    list_parquet_files,
    create_df,
    inject_failure_once,
    trip,
    write_table,
)

JANUARY = Period(time_at(), time_at(days=31, seconds=-1))
FEBRUARY = Period(time_at(days=31), time_at(days=60, seconds=-1))
TRIPS = [
    trip(1, "1", "23", user_id="u1", start_station_name="Elm Pl"),
    trip(2, "1", "23", user_id="u1"),
    trip(3, "12", "3", user_id="u1"),
    trip(4, "1", "9>B"),
    trip(5, "1", None, user_id="u2"),
    trip(
        6,
        "1",
        "3",
        user_id="u2",
        start_time=time_at(days=40),
        saved_at=time_at(days=40),
        start_station_name="Elm Place",
    ),
    *(trip(trip_id, "1", "3", saved_at=time_at(days=70)) for trip_id in (7, 8, 9)),
]


@pytest.fixture
def trips(tmp_path):
    return write_table(tmp_path / "in", "trips", TRIPS)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_period_reports_require_output_dir_before_reading_input(spark):
    with pytest.raises(ValueError, match="output folder"):
        period_reports.run_period_reports(spark, "no/such/input", JANUARY, None)


def test_restart_runs_only_incomplete_reports(spark, trips, output, monkeypatch):
    baseline = period_reports.run_period_reports(
        spark, trips, JANUARY, f"{output}-whole"
    )
    inject_failure_once(monkeypatch, files, "write_marker", f"{output}/end/_FINISHED")
    with pytest.raises(Stopped):
        period_reports.run_period_reports(spark, trips, JANUARY, output)
    with pytest.raises(IncompleteOutputError):
        read_completed_output(spark, f"{output}/end", period_reports.REPORT_SCHEMA)

    restarted = period_reports.run_period_reports(spark, trips, JANUARY, output)
    assert restarted.metrics["computed_steps"] == ["end", "user", "overall"]
    assert_same_rows(restarted.rows, baseline.rows)

    february_result = period_reports.run_period_reports(spark, trips, FEBRUARY, output)
    assert {row.trip_count for row in february_result.rows.collect()} == {1}


def test_top_routes_report_has_requested_length_despite_ties(spark, trips, output):
    report_df = period_reports.run_top_routes_report(
        spark, trips, JANUARY, output, length=3
    ).rows
    assert_same_rows(
        report_df, [(1, "1", "3", 3), (2, "1", "23", 2), (3, "1", "9>B", 1)]
    )
    with pytest.raises(ValueError, match="at least 1"):
        period_reports.run_top_routes_report(spark, trips, JANUARY, output, length=0)


def test_exports_one_json_document_per_chart_with_sorted_bars(
    spark, tmp_path, trips, output
):
    stations_path = write_table(
        tmp_path / "in", "stations", [("3", "Quay"), ("23", "Quay"), ("1", None)]
    )
    period_reports.export_charts(spark, trips, stations_path, JANUARY, output)
    part_files = (tmp_path / "out/charts").glob("part-*")
    charts = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    bars_by_chart = {
        (chart["chart_kind"], chart["chart_id"]): [
            (bar["bar_label"], bar["trip_count"]) for bar in chart["bars"]
        ]
        for chart in charts
    }
    assert len(charts) == 3
    assert bars_by_chart == {
        ("station", "1"): [("Quay", 3), ("Quay", 2), ("9>B", 1)],
        ("station", "12"): [("Quay", 1)],
        ("user", "u1"): [("1 to Quay", 2), ("12 to Quay", 1)],
    }


def test_user_report_accepts_single_value_dataframes_as_parameters(
    spark, trips, output
):
    def run_report(*user_ids):
        user_df = create_df(
            spark, build_schema(user=TEXT), [(user_id,) for user_id in user_ids]
        )
        lower_bound_df = create_df(spark, build_schema(bound=TIME), [(JANUARY.start,)])
        return user_reports.run_user_report(
            spark, trips, user_df, lower_bound_df, JANUARY.end, output
        ).rows

    assert_same_rows(
        run_report("u1"),
        [("u1", "1", "23", "Elm Place", None, 2), ("u1", "12", "3", None, None, 1)],
    )
    assert run_report().count() == 0
    with pytest.raises(ValueError, match="user_id has several values"):
        run_report("u1", "u2")


def test_all_users_report_rerun_overwrites_only_requested_period(
    spark, tmp_path, trips, output
):
    for period in (JANUARY, FEBRUARY):
        user_reports.run_all_users_report(spark, trips, period, output)
    corrected_path = write_table(
        tmp_path / "corrected", "trips", [trip(1, "5", "6", user_id="u3")]
    )
    january_df = user_reports.run_all_users_report(
        spark, corrected_path, JANUARY, output
    ).rows
    assert_same_rows(january_df, [("u3", "5", "6", None, None, 1)])
    february_table = user_reports.get_user_report_table(spark, output, FEBRUARY)
    assert_same_rows(
        february_table.fetch_one("u2"), [("u2", "1", "3", "Elm Place", None, 1)]
    )


def test_reports_trips_without_valid_route_key(spark, trips, output):
    assert route_keys.generate_trip_keys(spark, trips, output).metrics == {
        "unkeyed_trips": 1
    }
    assert_same_rows(spark.read.parquet(f"{output}/unkeyed"), [(4, "1", "9>B")])
    result = route_keys.save_keyed_route_counts(spark, trips, output)
    assert result.metrics == {"set_aside_trips": 1}
    assert_same_rows(result.rows, [("1>23", 2), ("12>3", 1), ("1>3", 4)])


def test_restart_does_not_duplicate_saved_routes(spark, tmp_path, output, monkeypatch):
    events = [
        (1, "b1", "u1", time_at(minutes=0), "pickup", "312", time_at()),
        (2, "b1", "u1", time_at(days=35), "return", "479", time_at()),
        (3, "b2", "u2", time_at(minutes=5), "return", "494", time_at()),
    ]
    events_path = write_table(tmp_path / "in", "dock_events", events * 2)
    inject_failure_once(monkeypatch, returns, "rank_routes")
    with pytest.raises(Stopped):
        returns.run_returns_report(spark, events_path, JANUARY, output)
    restarted = returns.run_returns_report(spark, events_path, JANUARY, output)
    assert restarted.metrics["computed_steps"] == ["report"]
    assert_same_rows(restarted.rows, [("312", "479", 1, 1)])
    assert returns.save_paired_trips(spark, events_path, output).rows.count() == 1


def test_refresh_replaces_affected_lists_and_is_idempotent(
    spark, tmp_path, trips, output
):
    cutoff = time_at(days=60)
    top_lists.store_monthly_lists(spark, trips, output, length=2, saved_before=cutoff)
    february_files = list_parquet_files(tmp_path / "out/start/rows/part=2024-02-01")

    changes_df = top_lists.refresh_monthly_lists(
        spark, trips, output, cutoff, length=2
    ).rows
    assert_same_rows(
        changes_df.filter("change_kind <> 'same'").select(
            *ROUTE, "old_count", "new_count", "change_kind"
        ),
        [("1", "3", None, 3, "added"), ("1", "9>B", 1, None, "dropped")],
    )
    rerun_df = top_lists.refresh_monthly_lists(
        spark, trips, output, cutoff, length=2
    ).rows
    assert [row.change_kind for row in rerun_df.collect()] == ["same"] * 4
    assert (
        february_files
        == list_parquet_files(tmp_path / "out/start/rows/part=2024-02-01")
        != set()
    )


def test_merge_monthly_lists_error_names_missing_stations(spark, trips, output):
    top_lists.store_monthly_lists(spark, trips, output, saved_before=time_at(days=1))
    with pytest.raises(IncompleteStoreError, match="'1' in 2024-02-01"):
        top_lists.merge_monthly_lists(spark, trips, output)


def test_daily_counts_resume_from_next_batch(spark, trips, output):
    def merge_batches(**options):
        return upkeep.update_daily_counts(spark, trips, output, **options).metrics[
            "merged_batches"
        ]

    assert [
        merge_batches(open_month=date(2024, 3, 15)),
        merge_batches(),
        merge_batches(),
    ] == [2, 1, 0]
    counts_df = (
        upkeep.get_daily_count_table(spark, output)
        .read()
        .filter("end_station_id = '3'")
    )
    counts_df = counts_df.drop("last_count")
    assert_same_rows(
        counts_df.filter("start_station_id = '1'").drop(*ROUTE),
        [
            (date(2024, 1, 1), 3, 1, date(2024, 3, 1)),
            (date(2024, 2, 10), 1, 1, date(2024, 2, 1)),
        ],
    )


def test_station_register_update_is_idempotent(spark, tmp_path, trips, output):
    station_rows = [
        ("1", "Site 1", "North", 46.5, -33.2),
        ("99", None, "South", None, None),
    ]
    stations_path = write_table(tmp_path / "in", "stations", station_rows)
    first_run = upkeep.update_register(spark, trips, stations_path, output)
    initial_files = list_parquet_files(tmp_path / "out/rows")
    second_run = upkeep.update_register(spark, trips, stations_path, output)

    assert (first_run.metrics["renamed"], second_run.metrics["renamed"]) == (1, 0)
    assert list_parquet_files(tmp_path / "out/rows") == initial_files
    assert_same_rows(
        upkeep.get_station_register_table(spark, output).read(),
        [("1", "Elm Place", "North", 46.5, -33.2), station_rows[1]],
    )
