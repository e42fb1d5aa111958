import json

import pytest

from dockroutes import cli
from dockroutes.streaming.trips import TopRoutesJob
from tests.support import assert_same_rows, trip, write_table

PERIOD_ARGS = ["--period", "2024-01-01", "2024-01-31 23:59:59"]


@pytest.fixture
def trips(tmp_path):
    rows = [
        trip(1, "a", "b", user_id="u1"),
        trip(2, "a", "b"),
        trip(3, "b", "a", user_id="u2"),
    ]
    return write_table(tmp_path / "in", "trips", rows)


def test_cli_options_map_to_job_parameters(spark, tmp_path, trips, capsys):
    cli.main(
        [
            "period-reports",
            "--trips",
            trips,
            *PERIOD_ARGS,
            "--output",
            str(tmp_path),
            "--length",
            "1",
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "overall")), [("all", "a", "b", 2, 1)]
    )
    metrics = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert metrics == {"computed_steps": ["counts", "start", "end", "user", "overall"]}


def test_stream_command_ingests_inbox_files(spark, tmp_path, trips):
    write_table(tmp_path / "in/later", "trips", [trip(4, "a", None)])
    path_args = ["--inbox", str(tmp_path / "in"), "--output", str(tmp_path)]
    cli.main(["stream", "top-routes", *path_args, "--files-per-batch", "1"])
    assert (tmp_path / "checkpoint/commits/1").exists()
    stored_df = TopRoutesJob(spark, str(tmp_path)).rows()
    assert_same_rows(stored_df, [("a", "b", 2, 1), ("b", "a", 1, 1)])


def test_lists_queries_and_saves_query_result(spark, tmp_path, trips, capsys):
    cli.main(["queries"])
    assert "station_adjacency" in capsys.readouterr().out
    path_args = ["--data-dir", str(tmp_path / "in"), "--output", str(tmp_path)]
    cli.main(["query", "station_adjacency", *path_args])
    saved_df = spark.read.parquet(str(tmp_path / "station_adjacency"))
    assert_same_rows(saved_df, [("a", 1, "b"), ("b", 1, "a")])


def test_rejects_table_missing_required_columns(spark, tmp_path):
    stations_path = write_table(tmp_path, "stations", [("3", "Quay")])
    with pytest.raises(
        SystemExit, match="lacks start_time, start_station_id, end_station_id"
    ):
        cli.main(
            [
                "top-routes",
                "--trips",
                stations_path,
                *PERIOD_ARGS,
                "--output",
                str(tmp_path),
            ]
        )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["top-routes", "--trips", "t", *PERIOD_ARGS], "required: --output"),
        (
            [
                "top-routes",
                "--trips",
                "t",
                "--output",
                "o",
                "--period",
                "soon",
                "later",
            ],
            "invalid",
        ),
        (
            ["user-trips", "--store", "s", "--user-id", "u1", "--user-id", "u2"],
            "several values",
        ),
    ],
)
def test_invalid_options_fail_fast(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err
