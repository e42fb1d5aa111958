"""Evaluate models on held-out trips and check for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest

from dockroutes.models import recommend
from dockroutes.models.anomalies import score_trips
from dockroutes.models.destination import evaluate_destinations
from dockroutes.models.duration import evaluate_durations
from dockroutes.models.forecast import evaluate_forecast
from dockroutes.models.profiles import cluster_stations
from dockroutes.queries.standard import (
    FORECAST_START,
    RIDE_SECONDS_SQL,
    ROUTE_SQL,
    ROUTED_TRIPS_SQL,
    TRAINING_END,
)
from dockroutes.schemas import STATIONS_SCHEMA, TRIPS_SCHEMA
from dockroutes.sources.tables import load_table
from tests.support import (
    T0,
    assert_same_rows,
    time_at,
    data_dir,
    create_df,
    run_sql,
    trip,
)

LATER = time_at(days=70)


@pytest.fixture
def sample(spark):
    return load_table(spark, data_dir("sf0.01"), "trips")


@pytest.fixture(scope="module")
def sample_rides():
    """Return the sample's train and test splits as lists of (trip id, user, route, seconds)."""
    _, rows = run_sql(
        data_dir("sf0.01"),
        f"""SELECT DISTINCT start_time < '{TRAINING_END}', trip_id, user_id, {ROUTE_SQL},
            {RIDE_SECONDS_SQL} FROM {ROUTED_TRIPS_SQL} WHERE start_time IS NOT NULL""",
    )
    splits = {True: [], False: []}
    for is_training, trip_id, user, start, end, seconds in rows:
        splits[is_training].append((trip_id, user, (start, end), seconds))
    return splits[True], splits[False]


def make_trip_with_duration(trip_id, start, end, seconds, start_time=T0, **columns):
    end_time = start_time + timedelta(seconds=seconds)
    return trip(
        trip_id, start, end, start_time=start_time, end_time=end_time, **columns
    )


def test_destination_model_beats_baseline(sample, sample_rides):
    training, test = sample_rides
    destination_counts = defaultdict(Counter)
    for _, user, (start, end), _ in training:
        for context in {(user, start), (None, start)}:
            destination_counts[context][end] += 1
    most_frequent = {
        key: min(counts, key=lambda end: (-counts[end], end))
        for key, counts in destination_counts.items()
    }
    baseline = mean(
        most_frequent.get((u, s), most_frequent.get((None, s))) == e
        for _, u, (s, e), _ in test
    )

    result = evaluate_destinations(sample, TRAINING_END)
    rows = result.rows.collect()
    accuracy = mean(row.predicted_station_id == row.end_station_id for row in rows)
    assert sorted(row.trip_id for row in rows) == sorted(
        trip_id for trip_id, *_ in test
    )
    assert result.metrics == pytest.approx(
        {"accuracy": accuracy, "baseline_accuracy": baseline}
    )
    assert accuracy > baseline


def test_cold_start_predicts_destination_seen_in_training(spark):
    test = [
        *[trip(2, "new", "secret", user_id="new", start_time=LATER)] * 2,
        trip(3, "a", "secret", start_time=LATER),
    ]
    for training, expected in [([trip(1, "a", "b", user_id="u")], "b"), ([], None)]:
        predictions_df = evaluate_destinations(
            create_df(spark, TRIPS_SCHEMA, training + test), TRAINING_END
        ).rows
        assert_same_rows(
            predictions_df, [(2, "secret", expected), (3, "secret", expected)]
        )


def test_duration_model_beats_route_median_baseline(spark, sample, sample_rides):
    training, test = (
        [r for r in split if 60 <= (r[3] or 0) <= 7200] for split in sample_rides
    )
    durations_by_route = defaultdict(list)
    for *_, route, seconds in training:
        durations_by_route[route].append(seconds)
    fallback = [median(seconds for *_, seconds in training)]
    baseline_mae = mean(
        abs(median(durations_by_route.get(route, fallback)) - s)
        for *_, route, s in test
    )

    result = evaluate_durations(
        sample, load_table(spark, data_dir("sf0.01"), "stations"), TRAINING_END
    )
    rows = result.rows.collect()
    assert_same_rows([row[:2] for row in rows], [(r[0], r[3]) for r in test])
    mae = mean(abs(row.predicted_seconds - row.actual_seconds) for row in rows)
    assert result.metrics == pytest.approx(
        {"mean_error": mae, "baseline_mean_error": baseline_mae}, rel=0.03
    )
    assert mae < 0.9 * baseline_mae


def test_duration_prediction_for_unknown_stations_uses_only_training_data(spark):
    trips = [
        make_trip_with_duration(1, "a", "b", 300),
        make_trip_with_duration(2, "x", "y", 7200, LATER),
        make_trip_with_duration(3, "x", "y", 59, LATER),
    ]
    result = evaluate_durations(
        create_df(spark, TRIPS_SCHEMA, trips),
        create_df(spark, STATIONS_SCHEMA, []),
        TRAINING_END,
    )
    assert_same_rows(result.rows, [(2, 7200, 300.0)])


def test_forecast_beats_weekday_mean_baseline(sample):
    _, sql_rows = run_sql(
        data_dir("sf0.01"),
        """SELECT start_station_id, start_time::DATE, count(DISTINCT trip_id) FROM trips
        WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL""",
    )
    daily_counts = Counter(
        {(station, (day - FORECAST_START).days): n for station, day, n in sql_rows}
    )
    station_days = {
        (station, day)
        for station, day_offset in daily_counts
        if day_offset < 0
        for day in range(14)
    }
    residuals = [
        mean(daily_counts[s, d % 7 - 7 * n] for n in (1, 2, 3, 4)) - daily_counts[s, d]
        for s, d in station_days
    ]
    baseline_rmse = math.sqrt(mean(residual**2 for residual in residuals))

    result = evaluate_forecast(sample, FORECAST_START)
    rows = result.rows.collect()
    actual = [
        (r.station_id, (r.forecast_date - FORECAST_START).days, r.actual_departures)
        for r in rows
    ]
    assert_same_rows(actual, [(*key, daily_counts[key]) for key in station_days])
    rmse = math.sqrt(
        mean((row.forecast_departures - row.actual_departures) ** 2 for row in rows)
    )
    assert result.metrics == pytest.approx(
        {"error": rmse, "baseline_error": baseline_rmse}
    )
    assert rmse < baseline_rmse


def test_forecast_reproduces_weekly_pattern_and_ignores_holdout_spike(spark):
    days = [day for day in range(35) for _ in range(1 + day % 7)] + [36] * 100
    trips = [
        trip(trip_id, "a", None, start_time=time_at(days=day))
        for trip_id, day in enumerate(days)
    ]
    forecast_df = evaluate_forecast(
        create_df(spark, TRIPS_SCHEMA, trips * 2), date(2024, 2, 5), days=7
    ).rows
    expected = [("a", date(2024, 2, 5 + n), 100 * (n == 1), 1.0 + n) for n in range(7)]
    assert_same_rows(forecast_df, expected)


def test_clustering_converges_is_deterministic_and_beats_peak_hour_baseline(sample):
    rows = cluster_stations(sample).collect()
    _, sql_rows = run_sql(
        data_dir("sf0.01"),
        """SELECT start_station_id, list(hour(start_time)) FROM trips
        WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 20""",
    )
    hourly_counts = {
        station: np.bincount(hours, minlength=24) for station, hours in sql_rows
    }
    assert_same_rows(
        [r[:3] for r in rows],
        [(s, int(h.sum()), int(h.argmax())) for s, h in hourly_counts.items()],
    )
    profiles = np.array(
        [hourly_counts[row.station_id] / row.departures for row in rows]
    )

    def compute_centroid_distances(labels):
        clusters, assignments = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [
                profiles[assignments == cluster].mean(axis=0)
                for cluster in range(len(clusters))
            ]
        )
        distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        return distances[np.arange(len(rows)), assignments], distances.min(axis=1)

    cluster_ids = [row.cluster_id for row in rows]
    assigned_distances, nearest_distances = compute_centroid_distances(cluster_ids)
    assert len(set(cluster_ids)) == 4
    assert all(
        cluster_id == min(r.station_id for r in rows if r.cluster_id == cluster_id)
        for cluster_id in set(cluster_ids)
    )
    assert [row.centre_distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (assigned_distances - nearest_distances).max() <= 0.01
    assert (assigned_distances**2).sum() <= (
        compute_centroid_distances([row.peak_hour // 6 for row in rows])[0] ** 2
    ).sum()
    assert_same_rows(cluster_stations(sample.repartition(7)), rows)


def test_one_cluster_per_profile_with_fewer_than_four_distinct_profiles(spark):
    hours = {
        "a": [7, 7, 8] * 7,
        "b": [7, 7, 8] * 14,
        "c": [8] * 20,
        "d": [9] * 20,
        "quiet": [1] * 19,
    }
    trips = [
        trip(1, s, None, start_time=time_at(hours=hour))
        for s in hours
        for hour in hours[s]
    ]
    clusters_df = cluster_stations(create_df(spark, TRIPS_SCHEMA, trips)).drop(
        "departures", "peak_hour"
    )
    assert_same_rows(
        clusters_df,
        [("a", "a", 0.0), ("b", "a", 0.0), ("c", "c", 0.0), ("d", "d", 0.0)],
    )


def test_suggestions_exclude_seen_routes_and_beat_popularity_baseline(
    sample, sample_rides
):
    training_routes = defaultdict(set)
    test_routes = defaultdict(set)
    for split, routes in zip(sample_rides, (training_routes, test_routes)):
        for _, user, route, _ in split:
            routes[user].add(route)
    del training_routes[None]
    rider_counts = Counter(
        route for routes in training_routes.values() for route in routes
    )
    popular_routes = sorted(
        rider_counts, key=lambda route: (-rider_counts[route], route)
    )

    result = recommend.evaluate_suggestions(sample, TRAINING_END)
    suggestions = defaultdict(dict)
    for user, rank, *route in result.rows.collect():
        suggestions[user][tuple(route)] = rank
    assert set(suggestions) == set(training_routes)
    for user, routes in suggestions.items():
        assert sorted(routes.values()) == [1, 2, 3, 4, 5]
        assert all(
            route in rider_counts and route not in training_routes[user]
            for route in routes
        )

    hits = sum(
        not test_routes[user].isdisjoint(routes) for user, routes in suggestions.items()
    )
    baseline_hits = sum(
        not test_routes[user].isdisjoint(
            [route for route in popular_routes if route not in seen_routes][:5]
        )
        for user, seen_routes in training_routes.items()
    )
    assert result.metrics == {"hits": hits, "baseline_hits": baseline_hits}
    assert hits > baseline_hits


def test_suggestions_match_brute_force_scoring(spark):
    rng = random.Random(9)
    trips = [
        (f"u{int(40 * rng.random() ** 3)}", *rng.choices("abcdefghijkl", k=2))
        for _ in range(400)
    ]
    trips.append(("loner", "y", "z"))
    trip_counts = Counter(trips)
    route_riders = Counter(user_route[1:] for user_route in trip_counts)
    station_riders = Counter(start for _, start, _ in trip_counts)
    affinity = Counter()
    for (user, *endpoints), count in trip_counts.items():
        for station in endpoints:
            affinity[user, station] += math.sqrt(count)

    def score_route(user, start, end):
        route_share = route_riders[start, end] / (
            station_riders[start] + recommend.QUIET_STATION_PRIOR
        )
        return_score = recommend.RETURN_ROUTE_SHARE * math.sqrt(
            trip_counts[user, end, start]
        )
        return max(affinity[user, start] * route_share, return_score)

    trips_df = create_df(
        spark,
        TRIPS_SCHEMA,
        [trip(1, start, end, user_id=user) for user, start, end in trips],
    )
    suggestion_scores = defaultdict(list)
    for user, _, *route in sorted(
        recommend.RouteRecommender(trips_df).suggest().collect()
    ):
        suggestion_scores[user].append(score_route(user, *route))
    for user in {user for user, *_ in trips}:
        scores = [
            score_route(user, *route)
            for route in route_riders
            if (user, *route) not in trip_counts
        ]
        assert suggestion_scores[user] == pytest.approx(
            sorted(scores, reverse=True)[:5]
        )


def test_suggests_only_remaining_unseen_route(spark):
    routes = [(f"s{i % 7}", f"e{i}") for i in range(60)]
    trips = [
        trip(1, *route, user_id=user) for route in routes for user in ("keen", "all")
    ]
    trips += [trip(2, "far", "away", user_id="all"), trip(3, "guest", "route")]
    suggestions_df = recommend.RouteRecommender(
        create_df(spark, TRIPS_SCHEMA, trips)
    ).suggest()
    assert_same_rows(suggestions_df, [("keen", 1, "far", "away")])


def test_injected_anomalies_score_above_normal_trips(spark):
    rng = random.Random(4)

    def make_commute(trip_id, seconds=None, hour=8, end="b", day=None):
        start_time = time_at(days=trip_id if day is None else day, hours=hour)
        seconds = rng.gauss(600, 60) if seconds is None else seconds
        return make_trip_with_duration(
            trip_id, "a", end, seconds, start_time, user_id="u1", board_id="b1"
        )

    # Inject synthetic anomalies among 300 normal commutes.
    anomalies = {
        "ends_before_start": make_commute(301, -40),
        "takes_no_time": make_commute(302, 0),
        "impossible_speed": make_commute(303, 30),
        "recorded_twice": make_commute(304, day=5),
        "false_start": make_commute(308, 20, end="a"),
        "kept_too_long": make_commute(309, 90_000),
        "odd_duration": make_commute(305, 20_000),
        "odd_hour": make_commute(306, 600, hour=3),
        "odd_route": make_commute(307, 600, end="c"),
    }
    normal_trips = [make_commute(trip_id) for trip_id in range(300)]
    guest_trip = trip(400, "a", "b", start_time=time_at(hours=8))
    trips = [
        *normal_trips,
        *normal_trips[:9],
        *anomalies.values(),
        guest_trip,
        trip(401, "a", None),
    ]
    stations = [("a", None, None, 46.5, -33.2), ("b", None, None, 46.52, -33.2)]
    rows = score_trips(
        create_df(spark, TRIPS_SCHEMA, trips),
        create_df(spark, STATIONS_SCHEMA, stations),
    ).collect()

    scored_trips = {row.trip_id: row for row in rows}
    assert len(rows) == len(scored_trips) == 310
    scored_anomalies = {
        reason: scored_trips.pop(row["trip_id"]) for reason, row in anomalies.items()
    }
    assert [row.reason for row in scored_anomalies.values()] == list(anomalies)
    assert [row.is_unusual for row in scored_anomalies.values()] == [True] * 7 + [
        False
    ] * 2
    assert not any(row.is_unusual for row in scored_trips.values())
    assert min(row.score for row in scored_anomalies.values()) > np.quantile(
        [r.score for r in scored_trips.values()], 0.95
    )
