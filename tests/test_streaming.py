"""Tests for streaming jobs with controlled micro-batch boundaries, failures and restarts."""

import re
from itertools import count, product

import pytest
from pyspark.errors import StreamingQueryException

from dockroutes.cli import STREAMS, run_stream
from dockroutes.periods import Period
from dockroutes.plans.period_reports import run_top_routes_report
from dockroutes.queries.catalog import get_reference_sql
from dockroutes.session import overridden
from dockroutes.sources.lines import stream_lines
from dockroutes.sources.replay import replay_table
from dockroutes.sources.tables import load_table, stream_table
from dockroutes.storage import files
from dockroutes.streaming import batches, docks, trips
from dockroutes.streaming.job import SHUFFLE_PARTITIONS_KEY, STATE_PARTITIONS_KEY
from tests.awkward_data import EdgeCaseDataGenerator
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    time_at,
    list_parquet_files,
    trip,
    write_table,
)


class StreamHarness:
    """Writes batches to an input directory and processes each with a new job instance."""

    def __init__(self, spark, base_dir, table, job_class):
        self.inbox = base_dir / "inbox"
        self.table = table
        self.numbers = count()
        self.inbox.mkdir()
        self.stream = stream_table(spark, str(self.inbox), table)
        self.job = lambda: job_class(spark, str(base_dir / "out"))

    def deliver(self, *rows):
        write_table(self.inbox / str(next(self.numbers)), self.table, rows)
        job = self.job()
        job.catch_up(self.stream)
        return job


def event(event_id, event_type, hour, received=None, board="b1"):
    return (
        event_id,
        board,
        "u1",
        time_at(hours=hour),
        event_type,
        "3",
        time_at(hours=received or hour),
    )


def test_ingestion_skips_malformed_lines_and_resumes_with_new_files_only(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    line_template = "60,3/10/2024 2:30:00,,3,Quay,,,{}\n"
    input_dir.mkdir()
    rejected_count = 0
    # The second line of the first file is deliberately truncated.
    for name, text in [
        ("a", line_template.format(1) + '"60","3/1\n'),
        ("b", line_template.format(2) * 2),
        ("c", ""),
    ]:
        (input_dir / f"{name}.csv").write_text(text)
        job = trips.TripIngestionJob(spark, str(tmp_path / "out"))
        job.catch_up(stream_lines(spark, str(input_dir)))
        rejected_count += job.observed["rejected_lines"]
    assert_same_rows(job.rows().select("end_station_id"), [("1",), ("2",), ("2",)])
    assert rejected_count == 1


def test_deduplicates_trips_regardless_of_arrival_delay(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "trips", trips.TripDeduplicationJob)
    harness.deliver(
        trip(1, "a", "b"),
        trip(1, "a", "b"),
        trip(2, "a", None, saved_at=time_at(days=400)),
    )
    job = harness.deliver(trip(1, "a", "b"), trip(3, "a", "b"))
    assert_same_rows(job.rows().select("trip_id"), [(1,), (2,), (3,)])


def test_route_enters_top_list_with_cumulative_count(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "trips", lambda *args: trips.TopRoutesJob(*args, length=1)
    )
    job = harness.deliver(
        *[trip(1, "a", "x")] * 3, *[trip(2, "a", "y")] * 2, trip(3, "b", "x")
    )
    assert_same_rows(job.rows(), [("a", "x", 3, 1), ("b", "x", 1, 1)])
    job = harness.deliver(*[trip(4, "a", "y")] * 2)
    assert_same_rows(job.rows(), [("a", "y", 4, 1), ("b", "x", 1, 1)])


def test_state_partition_count_is_independent_of_shuffle_partitions(spark, tmp_path):
    with overridden(spark, {SHUFFLE_PARTITIONS_KEY: "500", STATE_PARTITIONS_KEY: "2"}):
        StreamHarness(spark, tmp_path, "trips", trips.RouteTotalsJob).deliver(
            trip(1, "a", "b")
        )
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "500"
    assert len(list((tmp_path / "out/checkpoint/state/0").glob("[0-9]*"))) == 2


def test_event_deduplication_reads_only_matching_month_partitions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "dock_events", docks.HourlyStationFlowJob)
    harness.deliver(event(1, "pickup", 1), event(2, "pickup", 1000))
    for path in list_parquet_files(tmp_path / "out/seen/received_month=2024-02-01"):
        path.write_bytes(b"deliberately not Parquet")
    job = harness.deliver(event(1, "pickup", 1), event(3, "return", 1))
    assert_same_rows(
        job.rows(), [("3", time_at(hours=1), 1, 1), ("3", time_at(hours=1000), 1, 0)]
    )


def test_pairing_waits_for_delayed_events_and_keeps_open_pickups(spark, tmp_path):
    def get_pairs(job):
        return job.rows().select("pickup_event_id", "return_event_id")

    harness = StreamHarness(spark, tmp_path, "dock_events", docks.EventPairingJob)
    job = harness.deliver(
        event(1, "pickup", 0), event(2, "return", 2), event(3, "pickup", 1, board="b2")
    )
    assert_same_rows(get_pairs(job), [])

    delayed_event = event(4, "pickup", 1, received=25)
    too_late_event = event(5, "pickup", 1.5, received=26)
    job = harness.deliver(
        event(2, "return", 2), delayed_event, too_late_event, event(6, "return", 500)
    )
    assert_same_rows(get_pairs(job), [(4, 2)])

    job = harness.deliver(event(7, "return", 900, board="b2"))
    job.close()
    job.close()
    assert_same_rows(get_pairs(job), [(4, 2), (3, 7)])
    assert_same_rows(job.late.read(), [too_late_event])
    with pytest.raises(RuntimeError, match="closed"):
        harness.deliver(event(8, "pickup", 901))


def test_overdue_alert_is_emitted_only_after_watermark_passes_deadline(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "dock_events", docks.OverdueAlertsJob)
    job = harness.deliver(
        event(1, "pickup", 1), event(2, "pickup", 1, board="b2"), event(3, "return", 20)
    )
    assert job.rows().count() == 0

    job = harness.deliver(event(4, "return", 3, received=27), event(5, "pickup", 100))
    assert_same_rows(job.rows().select("event_id"), [(2,)])
    job.close()
    assert_same_rows(job.rows().select("event_id"), [(2,), (5,)])


def test_all_events_behind_watermark_go_to_late_table(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "dock_events", docks.UserSessionsJob)
    harness.deliver(event(1, "pickup", 50))
    harness.deliver(event(2, "pickup", 49.5), event(3, "pickup", 10))
    job = harness.deliver(event(4, "pickup", 11), event(3, "pickup", 10))
    assert_same_rows(job.rows(), [("u1", time_at(hours=49.5), time_at(hours=50), 2, 2)])
    assert_same_rows(job.late.read(), [event(3, "pickup", 10), event(4, "pickup", 11)])


def test_files_per_batch_is_lossless_or_rejected_for_input_split_by_board(
    spark, tmp_path
):
    input_dir = str(tmp_path / "in")
    for n in range(4):
        rows = [
            event(n, "pickup", 1, board=f"b{n}"),
            event(9 + n, "return", 90, board=f"b{n}"),
        ]
        write_table(f"{input_dir}/{n}", "dock_events", rows)
    result = run_stream(
        spark, "hourly-flow", input_dir, str(tmp_path / "out"), files_per_batch=1
    )
    assert_same_rows(
        result.rows, [("3", time_at(hours=1), 4, 0), ("3", time_at(hours=90), 0, 4)]
    )
    for stream in ("pairing", "overdue-alerts", "user-sessions"):
        with pytest.raises(ValueError, match="files-per-batch"):
            run_stream(
                spark, stream, input_dir, str(tmp_path / stream), files_per_batch=1
            )


def test_batch_writes_only_changed_rows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "trips", trips.RouteTotalsJob)
    harness.deliver(*(trip(n, f"s{n}", "x") for n in range(200)))
    job = harness.deliver(trip(200, "s7", "x"))
    assert (
        spark.read.parquet(
            *map(str, list_parquet_files(tmp_path / "out/totals"))
        ).count()
        == 201
    )
    assert_same_rows(job.rows().groupBy("trip_count").count(), [(1, 199), (2, 1)])


def test_period_reports_prune_month_partitions_of_streamed_routes(spark, tmp_path):
    (tmp_path / "capture").mkdir()
    lines = "".join(f"60,{month}/9/2024 8:00:00,,3,,,,3\n" for month in (1, 2, 3))
    (tmp_path / "capture/a.csv").write_text(lines)
    event_specs = enumerate(product((1, 940, 1700), ("pickup", "return")))
    write_table(
        tmp_path / "pairing",
        "dock_events",
        [event(n, k, h) for n, (h, k) in event_specs],
    )
    for stream in ("capture", "pairing"):
        output_dir = tmp_path / f"{stream}-out"
        run_stream(spark, stream, str(tmp_path / stream), str(output_dir), close=True)
        routes_dir = output_dir / "routes"
        for path in list_parquet_files(routes_dir) - list_parquet_files(
            routes_dir / "start_month=2024-02-01"
        ):
            path.write_bytes(b"deliberately not Parquet")
        period = Period(time_at(days=35), time_at(days=50))
        report = run_top_routes_report(spark, str(routes_dir), period, str(output_dir))
        assert_same_rows(report.rows, [(1, "3", "3", 1)])


TRIP_BATCHES = [
    [trip(1, "a", "b"), trip(2, "a", "b")],
    [trip(2, "a", "b"), trip(3, "a", "c")],
]
EVENT_BATCHES = [
    [event(1, "pickup", 1), event(2, "return", 5), event(3, "pickup", 50)],
    [event(3, "pickup", 50), event(4, "return", 51), event(5, "pickup", 52)],
]


@pytest.mark.parametrize(
    ("stream", "deliveries", "column", "wanted"),
    [
        ("unique-trips", TRIP_BATCHES, "trip_id", [1, 2, 3]),
        ("top-routes", TRIP_BATCHES, "trip_count", [3, 1]),
        ("pairing", EVENT_BATCHES, "return_event_id", [2, 4]),
        ("overdue-alerts", EVENT_BATCHES, "event_id", [1, 5]),
        *(
            pytest.param(*case, marks=pytest.mark.thorough)
            for case in [
                ("route-totals", TRIP_BATCHES, "trip_count", [3, 1]),
                ("trending-routes", TRIP_BATCHES, "trip_count", [3, 1] * 7),
                ("board-status", EVENT_BATCHES, "last_event_id", [5]),
                ("hourly-flow", EVENT_BATCHES, "pickup_count", [1, 0, 1, 0, 1]),
                ("user-sessions", EVENT_BATCHES, "event_count", [1] * 5),
            ]
        ),
    ],
)
def test_no_data_loss_after_failure_at_each_marker_write(
    spark, tmp_path, monkeypatch, stream, deliveries, column, wanted
):
    write_marker = files.write_marker
    failed_markers = set()

    def fail_once_per_marker(session, path, content):
        marker_key = batch_index, re.sub("[0-9a-f]{32}", "", path)
        if marker_key not in failed_markers and not path.endswith(".dockroutes"):
            failed_markers.add(marker_key)
            raise Stopped(path)
        write_marker(session, path, content)

    monkeypatch.setattr(files, "write_marker", fail_once_per_marker)
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    io_dirs = str(tmp_path / "in"), str(tmp_path / "out")
    for batch_index, rows in enumerate(deliveries):
        write_table(tmp_path / f"in/{batch_index}", STREAMS[stream][1], rows)
        result = None
        while result is None:
            try:
                result = run_stream(
                    spark, stream, *io_dirs, close=rows is deliveries[-1]
                )
            except (Stopped, StreamingQueryException) as exc:
                assert isinstance(exc, Stopped) or "Stopped" in str(exc)
    assert failed_markers
    assert_same_rows(result.rows.select(column), [(value,) for value in wanted])


def test_delayed_event_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "dock_events", docks.UserSessionsJob)
    assert (
        harness.deliver(event(1, "pickup", 0), event(2, "pickup", 1)).rows().count()
        == 2
    )
    job = harness.deliver(event(2, "pickup", 1), event(3, "return", 0.5, received=20))
    assert_same_rows(job.rows(), [("u1", time_at(), time_at(hours=1), 3, 2)])


@pytest.mark.parametrize(
    ("name", "table", "job_class"),
    [
        ("stream_dedupe_trips", "trips", trips.TripDeduplicationJob),
        ("stream_route_counts", "trips", trips.RouteTotalsJob),
        ("stream_top_routes_per_start", "trips", trips.TopRoutesJob),
        ("stream_standing_requests", "trips", trips.StationRequestsJob),
        ("stream_trending_routes", "trips", trips.TrendingRoutesJob),
        ("stream_board_status", "dock_events", docks.BoardStatusJob),
        ("stream_hourly_station_flow", "dock_events", docks.HourlyStationFlowJob),
        ("stream_pair_dock_events", "dock_events", docks.EventPairingJob),
        ("stream_overdue_pickups", "dock_events", docks.OverdueAlertsJob),
        ("stream_user_sessions", "dock_events", docks.UserSessionsJob),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, tmp_path, name, table, job_class
):
    class FailBeforeCommitJob(job_class):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            raise Stopped

    data_dir = EdgeCaseDataGenerator(seed=2, size=600).write(tmp_path / "data")
    job_args = [spark, str(tmp_path / "out")]
    if job_class is trips.StationRequestsJob:
        job_args.append(load_table(spark, data_dir, "requests"))

    replay = replay_table(load_table(spark, data_dir, table), table, deliveries=2)
    batch_iter = iter(replay)
    job = job_class(*job_args)
    next(batch_iter)
    job.catch_up(replay.stream)
    next(batch_iter)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        FailBeforeCommitJob(*job_args).catch_up(replay.stream)
    job.catch_up(replay.stream)
    job.close()
    assert_matches_sql(job.rows(), data_dir, get_reference_sql(name))
