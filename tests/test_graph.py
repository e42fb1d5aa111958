"""Test graph algorithms against simple in-memory reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import pairwise
from statistics import mean, median_low

import numpy as np
import pytest

from dockroutes.graph.balancing import project_onto_next_month
from dockroutes.graph.communities import detect_riding_zones
from dockroutes.graph.components import find_circulation_groups, find_service_areas
from dockroutes.graph.pagerank import pagerank
from dockroutes.graph.paths import find_fastest_paths, compute_top_route_reachability
from dockroutes.queries import network
from dockroutes.queries.standard import ROUTE_SQL, ROUTED_TRIPS_SQL
from dockroutes.schemas import TRIPS_SCHEMA
from dockroutes.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    time_at,
    data_dir,
    create_df,
    run_sql,
    trip,
    write_table,
)


def make_clustered_routes(
    seed=5, num_clusters=4, cluster_size=20, rides=900, leaving=0.08
):
    """Generate mostly intra-cluster routes, plus a sink, a source and an isolated self-loop."""
    rng = random.Random(seed)
    routes = [("0-1", "dead end"), ("source", "1-1"), ("alone", "alone"), ("", " ")]
    for _ in range(rides):
        start_cluster = rng.randrange(num_clusters)
        end_cluster = (
            rng.randrange(num_clusters) if rng.random() < leaving else start_cluster
        )
        start, end = (
            min(rng.randrange(cluster_size), rng.randrange(cluster_size)) for _ in "se"
        )
        routes.append((f"{start_cluster}-{start}", f"{end_cluster}-{end}"))
    return routes


def make_route_chain(prefix, length):
    return list(pairwise(f"{prefix}{i:03}" for i in range(length)))


def make_trip_rows(routes):
    incomplete_routes = [("0-1", None), (None, "nowhere")]
    return [
        trip(trip_id, *route)
        for trip_id, route in enumerate(routes + incomplete_routes)
    ]


def build_count_matrix(routes):
    stations = sorted({station for route in routes for station in route})
    counts = np.zeros((len(stations), len(stations)))
    for (start, end), trip_count in Counter(routes).items():
        counts[stations.index(start), stations.index(end)] = trip_count
    return stations, counts


def compute_hop_counts(origin, neighbours):
    hops, queue = {origin: 0}, [origin]
    for station in queue:
        for neighbour in neighbours[station]:
            if neighbour not in hops:
                hops[neighbour] = hops[station] + 1
                queue.append(neighbour)
    return hops


def test_pagerank_matches_exact_solution_within_tolerance(spark):
    routes = make_clustered_routes() + make_route_chain("c", 15) + [("c014", "c013")]
    stations, counts = build_count_matrix(routes)
    size = len(stations)
    out_degree = counts.sum(axis=1, keepdims=True)
    transitions = np.where(out_degree > 0, counts / np.maximum(out_degree, 1), 1 / size)
    exact_scores = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )

    scores = dict(
        pagerank(create_df(spark, TRIPS_SCHEMA, make_trip_rows(routes))).collect()
    )
    assert scores == pytest.approx(dict(zip(stations, exact_scores)), rel=1e-3)


def test_connected_components_handle_long_chains_and_cycles(spark, tmp_path):
    two_way = make_route_chain("t", 60)
    cycles = [
        *make_route_chain("r", 40),
        ("r039", "r000"),
        *make_route_chain("s", 3),
        ("s002", "s000"),
        ("r007", "s001"),
    ]
    routes = (
        make_clustered_routes(rides=150)
        + two_way
        + [(b, a) for a, b in two_way]
        + cycles
        + make_route_chain("o", 12)
    )
    write_table(tmp_path, "trips", make_trip_rows(routes))
    trips_df = load_table(spark, str(tmp_path), "trips")
    data_dir = str(tmp_path)
    assert_matches_sql(
        find_service_areas(trips_df), data_dir, network.STATION_COMPONENTS_SQL
    )
    assert_matches_sql(
        find_circulation_groups(trips_df),
        data_dir,
        network.STATION_STRONG_COMPONENTS_SQL,
    )


def test_reachability_matches_bfs_from_every_station(spark):
    routes = make_clustered_routes() + make_route_chain("c", 16) + [("c015", "0-0")]
    top_destinations = defaultdict(list)
    for (start, end), _ in sorted(
        Counter(routes).items(), key=lambda item: (-item[1], item[0])
    ):
        top_destinations[start] = [*top_destinations[start], end][:3]
    expected = []
    for station in build_count_matrix(routes)[0]:
        hops = [n for n in compute_hop_counts(station, top_destinations).values() if n]
        expected.append(
            (
                station,
                len(hops),
                *((float(mean(hops)), max(hops)) if hops else (None, None)),
            )
        )
    assert_same_rows(
        compute_top_route_reachability(
            create_df(spark, TRIPS_SCHEMA, make_trip_rows(routes)), 3
        ),
        expected,
    )


def test_fastest_paths_match_dijkstra_with_ties_broken_by_fewest_hops(spark):
    rng = random.Random(1)
    trips = [
        (*route, rng.choice([-5, 0.5, 60, 60, 120, 120.9, 180]))
        for route in make_clustered_routes()
    ]
    trips += [
        (*route, 1) for route in [("0-0", "c000"), *make_route_chain("c", 16)]
    ] + [("0-0", "c015", 17)]
    durations = defaultdict(lambda: defaultdict(list))
    for start, end, seconds in trips:
        if start != end and seconds >= 1:
            durations[start][end].append(int(seconds))
    shortest_paths, queue = {}, [(0, 0, "0-0")]
    while queue:
        total_seconds, hops, station = heapq.heappop(queue)
        if station not in shortest_paths:
            shortest_paths[station] = (station, total_seconds, hops)
            for end, seconds in durations[station].items():
                heapq.heappush(
                    queue, (total_seconds + median_low(seconds), hops + 1, end)
                )
    del shortest_paths["0-0"]

    rows = [
        trip(1, start, end, end_time=time_at(seconds=seconds))
        for start, end, seconds in trips
    ]
    trips_df = create_df(spark, TRIPS_SCHEMA, [*rows, trip(2, "0-0", "never timed")])
    assert_same_rows(find_fastest_paths(trips_df, "0-0"), shortest_paths.values())
    assert find_fastest_paths(trips_df, "unknown").count() == 0


def test_balancing_matches_in_memory_iterative_proportional_fitting(spark):
    routes_by_month = {
        1: make_clustered_routes(1),
        2: make_clustered_routes(2, rides=200),
        4: make_clustered_routes(3),
    }
    rows = [
        trip(1, *route, start_time=datetime(2024, month, 9))
        for month, routes in routes_by_month.items()
        for route in routes
    ]
    base_counts = Counter(routes_by_month[1])
    fitted = {route: float(count) for route, count in base_counts.items()}
    for _ in range(20):
        for axis in (0, 1):
            targets, totals = (
                Counter(route[axis] for route in routes_by_month[2]),
                Counter(),
            )
            for route, value in fitted.items():
                totals[route[axis]] += value
            fitted = {
                r: v and v * targets[r[axis]] / totals[r[axis]]
                for r, v in fitted.items()
            }

    expected = [
        (date(2024, 1, 1), *route, base_counts[route], value)
        for route, value in fitted.items()
    ]
    assert_same_rows(
        project_onto_next_month(create_df(spark, TRIPS_SCHEMA, rows)), expected
    )


def modularity(community_weights):
    normalised = community_weights / community_weights.sum()
    return np.trace(normalised) - (normalised.sum(axis=1) ** 2).sum()


def greedy_modularity(weights):
    """Return the modularity after repeatedly merging the community pair with the largest gain."""
    normalised = weights / weights.sum()
    while True:
        gains = normalised - np.outer(normalised.sum(axis=1), normalised.sum(axis=1))
        np.fill_diagonal(gains, 0)
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        if gains[target, source] <= 0:
            return modularity(normalised)
        for view in (normalised, normalised.T):
            view[target] += view[source]
            view[source] = 0


def assert_valid_communities(zones, routes):
    routes = [(start, end) for start, end in routes if start != end]
    stations, counts = build_count_matrix(routes)
    weights = counts + counts.T
    assert {row.station_id: row.trip_count for row in zones} == dict(
        zip(stations, weights.sum(1))
    )

    zone_by_station = {row.station_id: row.zone_id for row in zones}
    zone_neighbours = defaultdict(set)
    for start, end in routes:
        if zone_by_station[start] == zone_by_station[end]:
            zone_neighbours[start].add(end)
            zone_neighbours[end].add(start)
    assert zone_by_station == {
        station: min(compute_hop_counts(station, zone_neighbours))
        for station in stations
    }

    membership = np.eye(len(stations))[
        [stations.index(zone_by_station[station]) for station in stations]
    ]
    assert (
        modularity(membership.T @ weights @ membership)
        >= greedy_modularity(weights) - 0.03
    )


def test_communities_are_connected_deterministic_and_near_greedy_modularity(spark):
    routes = make_clustered_routes(leaving=0.3)
    zones = detect_riding_zones(
        create_df(spark, TRIPS_SCHEMA, make_trip_rows(routes))
    ).collect()
    assert_valid_communities(zones, routes)
    assert_same_rows(
        detect_riding_zones(
            create_df(spark, TRIPS_SCHEMA, make_trip_rows(routes[::-1])).repartition(3)
        ),
        zones,
    )


@pytest.mark.thorough
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_communities_are_valid_on_sample_tables(spark, scale):
    _, routes = run_sql(data_dir(scale), f"SELECT {ROUTE_SQL} FROM {ROUTED_TRIPS_SQL}")
    assert_valid_communities(
        network.station_communities(spark, data_dir(scale)).collect(), routes
    )
