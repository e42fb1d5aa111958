"""Tests that check both the queries and their reference SQL against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from dockroutes.operators.sketches import estimate_route_riders
from dockroutes.queries.catalog import QUERIES, get_reference_sql
from dockroutes.queries.standard import COLD_SEASON
from dockroutes.schemas import INPUT_SCHEMAS
from tests.support import assert_same_rows, time_at, run_sql, trip, write_table

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query_name, columns, expected, **tables):
        for table in INPUT_SCHEMAS:
            write_table(tmp_path, table, tables.get(table, []))
        assert_same_rows(
            QUERIES[query_name](spark, str(tmp_path)).select(columns.split(", ")),
            expected,
        )
        _, sql_rows = run_sql(
            str(tmp_path), f"SELECT {columns} FROM ({get_reference_sql(query_name)})"
        )
        assert_same_rows(sql_rows, expected)

    return assert_query_result


def make_user_trips(*legs):
    """Build trips for one user and board from ``(route, start second, end second)`` tuples."""
    shared_ids = {"user_id": "u", "board_id": "b"}
    return [
        trip(
            n,
            *route,
            start_time=time_at(seconds=start),
            end_time=time_at(seconds=end),
            **shared_ids,
        )
        for n, (route, start, end) in enumerate(legs)
    ]


def make_trip_on_day(day, route="ab", **columns):
    return trip(
        day, *route, start_time=time_at(days=day), saved_at=time_at(days=day), **columns
    )


def test_journey_splits_when_gap_exceeds_900_seconds(expect):
    legs = make_user_trips(
        ("ab", 0, 100), ("bc", 1000, 1100), ("cd", 1100, 1200), ("de", 2101, 2200)
    )
    columns = "first_trip_id, start_station_id, end_station_id, leg_count"
    expect("user_journeys", columns, [(0, "a", "d", 3), (3, "d", "e", 1)], trips=legs)


def test_commuter_route_requires_three_days_with_strictly_later_return_trip(expect):
    outbound_legs = [("ab", day * 86_400, 0) for day in range(4)]
    return_legs = [("ba", day * 86_400 + (day > 0), 0) for day in range(4)]
    columns = "start_station_id, commute_days, first_day"
    expected = [("a", 3, date(2024, 1, 2))]
    expect(
        "commuter_routes",
        columns,
        expected,
        trips=make_user_trips(*outbound_legs, *return_legs),
    )


def test_document_timestamp_tie_is_broken_by_highest_id(expect):
    documents = [
        (n, "u", time_at() if n < 3 else None, [(time_at(), "a", "b")] * n)
        for n in (1, 2, 3)
    ]
    expect("user_doc_routes", "doc_id, trip_count", [(2, 2)], user_docs=documents)


def test_reverted_station_name_creates_new_version(expect):
    names_by_day = {0: "Quay", 5: "Quay", 6: "Pier", 9: "Quay"}
    trips = [
        make_trip_on_day(day, start_station_name=name)
        for day, name in names_by_day.items()
    ]
    expected = [
        (1, "Quay", date(2024, 1, 7)),
        (2, "Pier", date(2024, 1, 10)),
        (3, "Quay", None),
    ]
    expect(
        "station_name_history",
        "version_no, station_name, valid_to",
        expected,
        trips=trips,
    )


def test_route_missing_from_full_list_is_bounded_by_lowest_listed_count(expect):
    trips = [
        *(make_trip_on_day(0, f"a{end}") for end in "0123456789" * 2),
        make_trip_on_day(40, "az"),
    ]
    expected = [*((end, 2, 2) for end in "0123456789"), ("z", 1, 3)]
    columns = "end_station_id, lower_count, upper_count"
    expect("route_bounds_from_store", columns, expected, trips=trips)


def test_list_is_stored_only_when_request_matches_period_exactly(expect):
    start, end = COLD_SEASON.start, COLD_SEASON.end
    tables = {
        "trips": [make_trip_on_day(0)] * 2,
        "requests": [
            (1, "start", "a", None, start, end),
            (2, "end", "b", None, start, time_at()),
        ],
    }
    expect(
        "missing_stations",
        "list_kind, station_id, trip_count",
        [("end", "b", 2)],
        **tables,
    )


def test_triple_baseline_demand_is_a_spike_only_after_four_week_warmup(expect):
    trips = [make_trip_on_day(day) for day in [0] * 8 + [1] * 9 + [28] * 6 + [29] * 6]
    columns = "trip_date, departures, usual_departures"
    expected = [(date(2024, 1, 29), 6, 2.0)]
    expect("station_demand_spikes", columns, expected, trips=trips)


def test_trip_concurrency_spans_midnight_and_excludes_end_time(expect):
    trips = make_user_trips(("ab", 0, 10), ("ab", 10, 90_000), ("ab", 86_400, 86_401))
    expected = [(2, 1, time_at()), (1, 2, time_at(days=1))]
    expect(
        "peak_concurrent_trips",
        "started_count, peak_count, peak_time",
        expected,
        trips=trips,
    )


def test_unmatched_events_are_labeled_with_reason(expect):
    event_types = [
        "return",
        "pickup",
        "pickup",
        "service",
        "return",
        "PICKUP",
        "pickup",
    ]
    events = [
        (n, "b", "u", time_at(hours=n), event_type, "3", time_at())
        for n, event_type in enumerate(event_types)
    ]
    expected = [(0, "no_pickup"), (1, "no_return"), (5, "unusable"), (6, "still_out")]
    expect(
        "unmatched_dock_events", "event_id, reason", expected, dock_events=events * 2
    )


def test_null_station_is_not_counted_as_relocation(expect):
    trips = make_user_trips(
        ("ab", 0, 1), (("c", None), 2, 3), ("db", 4, 5), ("ca", 6, 7), ("ab", 8, 9)
    )
    columns = "from_station_id, to_station_id, move_count, board_count"
    expect("board_relocations", columns, [("b", "c", 2, 1)], trips=trips)


def test_ranks_are_compared_with_previous_calendar_month(expect):
    trips = [
        make_trip_on_day(0),
        make_trip_on_day(1, "ac"),
        make_trip_on_day(40, "ac"),
        make_trip_on_day(100),
    ]
    expected = [(JANUARY, 0, None)] * 2 + [
        (FEBRUARY, 1, 1),
        (date(2024, 4, 1), 0, None),
    ]
    expect(
        "route_rank_changes",
        "period_month, previous_count, rank_gain",
        expected,
        trips=trips,
    )


def test_duration_percentiles_are_not_interpolated(expect):
    trips = make_user_trips(*(("ab", 0, end) for end in (-0.5, 0.9, 10, 20, 70)))
    columns = "trip_count, min_seconds, mean_seconds, median_seconds, p90_seconds"
    expect("route_duration_stats", columns, [(4, 0, 25.0, 10, 70)], trips=trips)


def test_only_trailing_empty_request_fields_are_dropped(expect):
    lines = [
        (1, "f", "end", "3,,x,y,,"),
        (2, "f", "start", ",,"),
        (3, "f", "start", ""),
    ]
    expected = [("endStation", "3"), ("timeStart", ""), ("timeEnd", "x"), ("3", "y")]
    expected.append(("startStation", ""))
    expect(
        "explode_request_fields",
        "field_key, field_value",
        expected,
        request_lines=lines,
    )


def test_similar_stations_uses_cosine_similarity_of_destination_counts(expect):
    trips = [
        make_trip_on_day(0, route) for route in ["ax"] * 3 + ["ay"] * 4 + ["bx", "cz"]
    ]
    columns = "station_id, similar_station_id, similarity"
    expect("similar_stations", columns, [("a", "b", 0.6), ("b", "a", 0.6)], trips=trips)


def test_trending_routes_counts_trip_in_seven_sliding_windows(expect):
    expected = [(date(2024, 1, day), 1 + (day == 10)) for day in range(4, 17)]
    trips = [make_trip_on_day(9), make_trip_on_day(15)]
    expect("stream_trending_routes", "window_start, trip_count", expected, trips=trips)


@pytest.mark.parametrize("users", [2_000, 600_000])
def test_rider_estimate_is_unaffected_by_duplicates_and_partitioning(spark, users):
    route_cols = F.lit("a").alias("start_station_id"), F.lit("b").alias(
        "end_station_id"
    )
    trips_df = spark.range(users).select(
        F.col("id").cast("string").alias("user_id"), *route_cols
    )
    duplicated_df = trips_df.union(trips_df.limit(700)).repartition(5)
    baseline, with_duplicates = (
        estimate_route_riders(df).first().user_estimate
        for df in (trips_df, duplicated_df)
    )
    assert baseline == with_duplicates == pytest.approx(users, rel=0.02)
