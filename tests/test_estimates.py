"""Tests comparing sketches, sampling and blockwise similarity with exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from dockroutes.operators import sketches
from dockroutes.operators.similarity import find_most_similar_stations
from dockroutes.plans.upkeep import store_rider_summaries
from dockroutes.queries.stations import SIMILAR_STATIONS_SQL
from dockroutes.schemas import END, START
from dockroutes.sources.tables import load_table, get_table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_at,
    trip,
    write_table,
)

BUSY_STATIONS = ["3", "3 ", "1:2", "", "😀>"]


@pytest.fixture(scope="module")
def rides():
    """Generate skewed trips: a few routes with many riders, and more rare routes than a sketch can track."""
    rng = random.Random(11)

    def sample_station_id(is_busy):
        return (
            BUSY_STATIONS[int(rng.random() ** 3 * len(BUSY_STATIONS))]
            if is_busy
            else str(rng.randrange(10, 200))
        )

    def generate_trip(trip_id):
        start_time = time_at(days=rng.uniform(0, 150))
        is_busy = trip_id % 2
        user_id = rng.choice([None, "", "shared", *[f"u{rng.randrange(20_000)}"] * 5])
        end_time = start_time + timedelta(seconds=rng.lognormvariate(6, 1) - 20)
        return trip(
            trip_id,
            sample_station_id(is_busy),
            sample_station_id(is_busy),
            user_id=user_id,
            start_time=start_time,
            end_time=end_time,
        )

    rows = [generate_trip(trip_id) for trip_id in range(60_000)]
    return [*rows, *rows[:500], trip(-1, "guests", "only"), trip(-2, None, None)]


@pytest.fixture(scope="module")
def folder(rides, tmp_path_factory):
    folder = tmp_path_factory.mktemp("rides")
    write_table(folder, "trips", rides)
    return str(folder)


@pytest.fixture
def trips(spark, folder):
    return load_table(spark, folder, "trips").repartition(5)


def assert_rider_estimates(estimates, users_by_group):
    assert {group: n for group, (n, _) in estimates.items()} == {
        group: len(users) for group, users in users_by_group.items()
    }
    for group, (_, estimate) in estimates.items():
        exact_count = len(set(users_by_group[group]) - {None})
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_estimates_distinct_riders_per_route(trips, rides):
    users_by_route = defaultdict(list)
    for ride in rides[:-1]:
        users_by_route[ride[START], ride[END]].append(ride.get("user_id"))
    rows = sketches.estimate_route_riders(trips).collect()
    assert_rider_estimates({row[:2]: row[2:] for row in rows}, users_by_route)


def test_estimates_quarterly_riders_from_compact_stored_summaries(
    spark, folder, rides, tmp_path
):
    users_by_station_quarter = defaultdict(list)
    for ride in rides:
        if ride.get("user_id") is not None:
            quarter = date(2024, 1 if ride["start_time"].month < 4 else 4, 1)
            users_by_station_quarter[ride[START], quarter].append(ride["user_id"])
    summaries_df = store_rider_summaries(
        spark, get_table_path(folder, "trips"), str(tmp_path)
    ).rows
    assert max(len(row.riders) for row in summaries_df.collect()) < 9000
    rows = sketches.estimate_quarterly_riders(summaries_df).collect()
    assert_rider_estimates({row[:2]: row[3:] for row in rows}, users_by_station_quarter)
    assert sorted(row.month_count for row in rows if row[START] == "3") == [2, 3]


def test_quantiles_are_observed_durations_within_rank_error(trips, rides):
    durations_by_station = defaultdict(list)
    for ride in rides[:-2]:
        if ride["end_time"] >= ride["start_time"]:
            durations_by_station[ride[START]].append(
                int((ride["end_time"] - ride["start_time"]).total_seconds())
            )
    rows = sketches.estimate_duration_quantiles(trips).collect()
    assert len(rows) == len(durations_by_station)
    for station, count, *estimates in rows:
        sorted_durations = sorted(durations_by_station[station])
        assert count == len(sorted_durations)
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_durations, estimate) + 1
            max_rank = bisect_right(sorted_durations, estimate)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_routes_meet_recall_and_error_bounds(trips, rides):
    exact_counts = Counter((ride[START], ride[END]) for ride in rides[:-1])
    total = exact_counts.total()
    estimates = {
        row[:2]: row.trip_estimate
        for row in sketches.estimate_heavy_routes(trips).collect()
    }
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for route, estimate in estimates.items():
        assert (
            exact_counts[route] >= 0.001 * total
            and abs(estimate - exact_counts[route]) <= 0.001 * total
        )


def test_sampled_arrival_estimates_are_deterministic_and_within_tolerance(trips, rides):
    estimate_rows = sketches.estimate_arrivals(trips).collect()
    assert_same_rows(
        sketches.estimate_arrivals(trips.distinct().repartition(3)), estimate_rows
    )
    estimates = Counter({row[END]: row.trip_estimate for row in estimate_rows})
    exact_counts = Counter({ride["trip_id"]: ride[END] for ride in rides[:-1]}.values())
    station_counts = [
        (estimates[station], exact_counts[station]) for station in exact_counts
    ]
    for estimate, count in [*station_counts, (estimates.total(), exact_counts.total())]:
        assert abs(estimate - count) <= 40 + 15 * math.sqrt(count)


def test_similarity_is_independent_of_block_size(trips, folder):
    assert_matches_sql(
        find_most_similar_stations(trips, block_stations=25),
        folder,
        SIMILAR_STATIONS_SQL,
    )
