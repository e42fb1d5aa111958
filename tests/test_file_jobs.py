"""Tests for jobs that read trip and request files. All file content is synthetic."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest

from dockroutes.plans import ingest, station_reports
from dockroutes.sources.request_files import read_station_request
from dockroutes.sources.trip_files import read_trip_files
from tests.support import assert_same_rows

TRIP_FILE = """\
"c0","starttime","c2","start_id","start_name","c5","c6","end_id","end_name","user_id"
"1","9/1/2016 00:00:00","x","312","Alder St","x","x","479","Birch Ave","u1"
"2","9/9/2016 08:00:00","x","312","Alder St","x","x","479","Birch Ave","u1"
"3","9/21/2016 09:35:38","x","312","Alder St","x","x","479","Birch Ave","u2"
"3","9/21/2016 09:35:38","x","312","Alder St","x","x","479","Birch Ave","u2"
"5","9/21/2016 10:00:00","x","312","Alder St","x","x","494","Cedar Sq","u1"
"6","9/22/2016 10:00:00","x","312","Alder St","x","x","531","Dock Rd, North","u2"
"7","9/23/2016 11:00:00","x","479","Birch Ave","x","x","312","Alder St","u3"
"8","9/24/2016 12:00:00","x","494","Cedar Sq","x","x","494","Cedar Sq","u3"
"9","9/25/2016 13:00:00","x","1","Elm Pl","x","x","23","Fir Ln","u3"
"10","9/25/2016 14:00:00","x","12","Gum Way","x","x","3","Holly Ct","u3"
"11","9/30/2016 23:59:59","x","494","Cedar Sq","x","x","479","Birch Avenue","u2"
"12","8/1/2016 00:06:11","x","312","Alder St","x","x","479","Birch Ave","u1"
"13","10/1/2016 00:00:00","x","312","Alder St","x","x","494","Cedar Sq","u1"
"14","10/15/2016 07:00:00","x","531","Dock Rd, North","x","x","312","Alder St","u1"
"""
# Intentionally malformed, except for the last two lines.
DIRTY_TRIP_FILE = """\
"c0","starttime","c2","start_id","start_name","c5","c6","end_id","end_name"

"19"x","9/21/2016 09:35:38","x","312","Alder St","x","x","479","Birch Ave"
"20","2/30/2016 00:00:00","x","312","Alder St","x","x","479","Birch Ave"
"21","9/21/2016 9:35","x","312","Alder St","x","x","479","Birch Ave"
"22","9/21/2016 09:35:38","x","312"
"23","9/21/2016 09:35:38","x","","Alder St","x","x","479","Birch Ave"
24,8/21/2016 9:35:38,x,312 ,,x,x,479
"25","3/13/2016 02:30:00","x","312","The ""Old"" Quay\\","x","x","479","","a","b","c"
"""
SEPTEMBER = "20160901000000,20160930235959"


def write(path: Path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_report_lines(output_dir: Path) -> list[str]:
    part_files = sorted((output_dir / "report").glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


@pytest.fixture
def run_job(spark, tmp_path):
    """Provide a function that runs a station job on both trip files and a request, returning report lines and metrics."""
    write(tmp_path / "trips/clean.csv", TRIP_FILE)
    write(tmp_path / "trips/dirty.csv", DIRTY_TRIP_FILE)

    def run(job, request_text, **options):
        request_file = write(tmp_path / "request.csv", request_text)
        result = job(
            spark,
            str(tmp_path / "trips"),
            request_file,
            str(tmp_path / "out"),
            **options,
        )
        return read_report_lines(tmp_path / "out"), result.metrics

    return run


def test_start_report_is_sorted_and_overwritten_on_rerun(run_job):
    lines, metrics = run_job(
        station_reports.run_start_station_report, f"312,{SEPTEMBER}\n\n \t\n"
    )
    assert lines == ["479: 4", "494: 1", "531: 1"]
    assert metrics == {
        "request_found": True,
        "blank_request_lines": 2,
        "malformed_request_lines": 0,
    }

    lines, _ = run_job(station_reports.run_start_station_report, f"494,{SEPTEMBER}")
    assert lines == ["479: 1", "494: 1"]


def test_end_report_lists_top_n_origins(run_job):
    job = station_reports.run_end_station_report
    assert run_job(job, f"479,{SEPTEMBER}")[0] == ["312: 4", "494: 1"]
    assert run_job(job, f"494,{SEPTEMBER}", length=1)[0] == ["312: 1"]


def test_arrivals_report_ignores_station_and_uses_exclusive_period_bounds(run_job):
    lines, _ = run_job(
        station_reports.run_arrivals_report, f"no such station,{SEPTEMBER}"
    )
    assert lines == ["479: 3", "494: 2", "23: 1", "3: 1", "312: 1", "531: 1"]


@pytest.mark.parametrize(
    ("request_text", "found"),
    [
        ("312,2016091000000,20160930235959", False),
        ("", False),
        ("312,20161001000000,20160901000000", True),
    ],
)
def test_invalid_request_or_reversed_period_produces_empty_report(
    run_job, request_text, found
):
    lines, metrics = run_job(station_reports.run_start_station_report, request_text)
    assert (lines, metrics["request_found"]) == ([], found)


def test_missing_output_path_fails_before_reading_input(spark):
    with pytest.raises(ValueError, match="output folder"):
        station_reports.run_start_station_report(spark, "no/trips", "no/request", "")


def test_selects_first_valid_request_by_file_name_then_line(spark, tmp_path):
    write(tmp_path / "a.csv", f"bad line\n7,{SEPTEMBER}\n1,{SEPTEMBER}\n")
    write(tmp_path / "b.csv", f"2,{SEPTEMBER}\n" * 50)
    request, counts = read_station_request(spark, str(tmp_path))
    assert (request.station_id, request.period.end) == (
        "7",
        datetime(2016, 9, 30, 23, 59, 59),
    )
    assert counts["malformed_request_lines"] == 1


def test_reads_gzip_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(TRIP_FILE.replace("\n", "\r\n").encode())
    )
    expected = read_trip_files(
        spark, write(tmp_path / "plain.csv", TRIP_FILE)
    ).collect()
    assert len(expected) == 14
    assert_same_rows(read_trip_files(spark, str(tmp_path / "packed.csv.gz")), expected)


def test_parses_long_lines_without_truncation(spark, tmp_path):
    station_name = 'x"",' * 200_000
    line = f'1,1/2/2024 3:04:05,,7,"{station_name}",,,8' + ",more" * 50_000
    trips = read_trip_files(
        spark, write(tmp_path / "long.csv", f'{line}\n{line}"\n')
    ).collect()
    assert [trip.start_station_name for trip in trips] == ['x",' * 200_000]


def test_trip_load_accounts_for_every_line_and_is_idempotent(spark, tmp_path):
    source_path = write(tmp_path / "dirty.csv", DIRTY_TRIP_FILE)
    output_dir = str(tmp_path / "out")
    ingest.load_trip_files(spark, source_path, output_dir)
    result = ingest.load_trip_files(spark, source_path, output_dir)

    assert result.metrics == {"loaded_lines": 2, "rejected_lines": 7}
    assert_same_rows(
        result.rows.drop("start_month"),
        [
            (datetime(2016, 8, 21, 9, 35, 38), "312 ", None, "479", None, None),
            (datetime(2016, 3, 13, 2, 30), "312", 'The "Old" Quay\\', "479", None, "a"),
        ],
    )
    rejected_lines = (
        ingest.read_rejected_lines(spark, output_dir).orderBy("line_id").collect()
    )
    assert [line.line_text for line in rejected_lines] == DIRTY_TRIP_FILE.splitlines()[
        :7
    ]
    assert [line.reject_reason for line in rejected_lines] == [
        "non_numeric_lead",
        "blank",
        "bad_quoting",
        *["bad_timestamp"] * 2,
        *["missing_station"] * 2,
    ]


def test_strict_load_accepts_headers_but_fails_on_malformed_rows_without_overwriting(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    ingest.load_trip_files(
        spark, write(tmp_path / "clean.csv", TRIP_FILE), output_dir, strict=True
    )
    with pytest.raises(
        ingest.MalformedInputError, match="bad_timestamp in .*dirty.csv"
    ):
        ingest.load_trip_files(
            spark, write(tmp_path / "dirty.csv", DIRTY_TRIP_FILE), output_dir, True
        )
    assert ingest.read_loaded_trips(spark, output_dir).count() == 14


def test_request_load_stores_valid_requests_and_counts_skipped_lines(spark, tmp_path):
    source_path = write(
        tmp_path / "requests.csv", f"312,{SEPTEMBER},extra\n\n,{SEPTEMBER}\n7,soon\n"
    )
    result = ingest.load_request_files(spark, source_path, str(tmp_path / "out"))
    assert result.metrics == {"loaded_lines": 1, "blank_lines": 1, "malformed_lines": 2}
    [stored_request] = spark.read.parquet(str(tmp_path / "out/requests")).collect()
    assert (stored_request.station_id, stored_request.time_start) == (
        "312",
        datetime(2016, 9, 1),
    )

    with pytest.raises(ingest.MalformedInputError, match="missing_station"):
        ingest.load_request_files(
            spark, source_path, str(tmp_path / "out"), strict=True
        )


def test_audit_counts_duplicates_per_file_and_total_blank_lines(spark, tmp_path):
    write(tmp_path / "trips/clean.csv", TRIP_FILE)
    write(tmp_path / "trips/dirty.csv", DIRTY_TRIP_FILE)
    result = ingest.audit_trip_files(
        spark, str(tmp_path / "trips"), str(tmp_path / "out")
    )
    counts_df = result.rows.select(
        "line_count", "blank_count", "trip_count", "repeat_count"
    )
    assert_same_rows(counts_df, [(15, 0, 14, 1), (9, 1, 2, 0)])
    assert result.metrics == {"blank_lines": 1}
