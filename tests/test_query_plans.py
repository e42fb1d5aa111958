"""Test the physical plan properties that determine query scalability."""

import re
from datetime import datetime

import pytest

from dockroutes.operators.ranges import count_in_ranges
from dockroutes.operators.reports import get_top_routes
from dockroutes.periods import Period
from dockroutes.plans.ingest import load_trip_lines
from dockroutes.plans.period_reports import run_top_routes_report
from dockroutes.queries.catalog import QUERIES
from dockroutes.queries.standard import COLD_SEASON
from dockroutes.schemas import END, TRIP_LINES_SCHEMA, TRIPS_SCHEMA
from dockroutes.session import overridden
from dockroutes.sources.tables import load_table, get_table_path
from dockroutes.sources.trip_files import parse_valid_trips
from tests.support import (
    assert_same_rows,
    time_at,
    data_dir,
    list_parquet_files,
    create_df,
    trip,
    write_table,
)


def get_physical_plan(df):
    with overridden(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def get_query_plan(spark, name):
    return get_physical_plan(QUERIES[name](spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("filter_start_station", "EqualTo(start_station_id,3)"),
        ("filter_end_station", "EqualTo(end_station_id,3)"),
        ("filter_user", "EqualTo(user_id,u7)"),
        ("filter_time_exclusive", "GreaterThan(start_time,"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, name, pushed):
    assert pushed in get_query_plan(spark, name).split("PushedFilters")[1]


def test_top_routes_prunes_columns_and_shuffles_partial_counts_once(spark):
    plan = get_physical_plan(
        get_top_routes(load_table(spark, data_dir("sf0.001"), "trips"), COLD_SEASON)
    )
    assert (
        "struct<start_time:timestamp_ntz,start_station_id:string,end_station_id:string>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan
    assert plan.count("Exchange") == 1


def test_window_group_limit_is_applied_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_query_plan(spark, "top_routes_by_hour")
    )


def test_trip_lines_are_split_once(spark):
    plan = get_physical_plan(
        parse_valid_trips(load_table(spark, data_dir("sf0.001"), "trip_lines"))
    )
    assert plan.count("regexp_extract_all") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "batch_requests",
        "batch_user_requests",
        "trips_in_event_periods",
        "route_counts",
        "peak_concurrent_trips",
        "commuter_routes",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, name):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|Python", get_query_plan(spark, name)
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [("user_journeys", 0), ("batch_requests", 1), ("join_request_range", 1)],
)
def test_final_plan_does_not_rescan_trips(spark, name, scans):
    assert get_query_plan(spark, name).count("/trips.parquet") == scans


def test_reports_are_sorted_by_descending_count_then_route(spark):
    for name in ("sort_counts", "route_counts"):
        rows = QUERIES[name](spark, data_dir("sf0.001")).collect()
        assert rows == sorted(rows, key=lambda row: (-row.trip_count, *row[:2]))


def test_period_report_prunes_month_partitions(spark, tmp_path):
    lines = [(month, "f", f"60,{month}/9/2024 8:00:00,,a,,,,b") for month in (1, 2, 3)]
    load_trip_lines(create_df(spark, TRIP_LINES_SCHEMA, lines), str(tmp_path))
    table_path = tmp_path / "lines/outcome=loaded"
    for path in list_parquet_files(table_path) - list_parquet_files(
        table_path / "start_month=2024-02-01"
    ):
        path.write_bytes(b"deliberately not Parquet")
    period = Period(datetime(2024, 2, 5), datetime(2024, 2, 20))
    report = run_top_routes_report(spark, str(table_path), period, str(tmp_path))
    assert_same_rows(report.rows, [(1, "a", "b", 1)])


def test_skew_join_splits_hot_key_when_requests_cannot_be_broadcast(spark, tmp_path):
    trips = [
        trip(n, "a", "b", user_id="busy" if n % 2 else f"u{n}") for n in range(4000)
    ]
    create_df(spark, TRIPS_SCHEMA, trips).repartition(4).write.parquet(
        get_table_path(tmp_path, "trips")
    )
    write_table(
        tmp_path, "requests", [(1, "user", None, "busy", time_at(), time_at(days=1))]
    )
    trips_df, requests_df = (
        load_table(spark, str(tmp_path), name) for name in ("trips", "requests")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    }
    with overridden(spark, skew_join_conf):
        counts_df = count_in_ranges(trips_df, requests_df, ["user_id"], [END])
        assert [row.trip_count for row in counts_df.collect()] == [2000]
        skew_join_types = re.findall(
            r"SortMergeJoin\(skew=true\).*(LeftSemi|LeftOuter)",
            get_physical_plan(counts_df),
        )
    assert sorted(skew_join_types) == ["LeftOuter", "LeftSemi"]
