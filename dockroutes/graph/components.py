"""Weakly and strongly connected components of the route network."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.graph.network import (
    LABEL,
    NODE,
    SOURCE,
    TARGET,
    WEIGHT,
    remap_labels,
    relabel_by_min_node,
    get_nodes,
    relabel_edges,
    reverse_edges,
    build_route_edges,
    filter_same_label_edges,
)
from dockroutes.storage.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

HOPS_PER_PASS = 3


def _random_priority(node_col: str, seed: int) -> Column:
    """Return a seeded pseudorandom sort key, so convergence does not depend on node numbering."""
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("draw"), F.col(node_col).alias(NODE)
    )


def _materialize_simple_edges(edges: DataFrame) -> DataFrame | None:
    """Materialize the edges without duplicates or self-loops, or return None if none remain."""
    simple_edges = (
        edges.filter(F.col(SOURCE) != F.col(TARGET)).select(SOURCE, TARGET).distinct()
    )
    materialized, metrics = materialize_with_metrics(simple_edges, edges=F.count("*"))
    return materialized if metrics["edges"] else None


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node of minimum random priority within ``HOPS_PER_PASS`` hops."""
    source = F.col(SOURCE).alias(NODE)
    min_priority = F.min("first").alias("first")
    messages = edges.withColumn(
        "first", F.least(_random_priority(SOURCE, seed), _random_priority(TARGET, seed))
    )
    for _ in range(HOPS_PER_PASS - 1):
        messages = edges.join(
            messages.groupBy(source).agg(min_priority), F.col(TARGET) == F.col(NODE)
        )
    return (
        messages.groupBy(source)
        .agg(min_priority)
        .select(NODE, F.col(f"first.{NODE}").alias(LABEL))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its connected component, ignoring edge direction.

    Each iteration contracts every node into a randomly chosen nearby leader. The graph shrinks by a
    constant fraction each time, so even a long path needs few iterations (Boegeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    labels = nodes.select(NODE, F.col(NODE).alias(LABEL))
    active_edges = edges.unionByName(reverse_edges(edges))
    seeds = count()
    while active_edges is not None:
        leaders = materialize(_assign_leaders(active_edges, next(seeds)))
        labels = remap_labels(labels, leaders)
        previous_edges = active_edges
        active_edges = _materialize_simple_edges(relabel_edges(active_edges, leaders))
        release_scratch_tables(previous_edges)
    return labels


def _find_min_reachable(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's minimum reachable node, forward (``ahead``) and backward (``behind``).

    Nodes are compared by random priority. Each node reads the labels of its neighbours and of the
    node its own label points to (pointer jumping), which speeds up convergence on long paths.
    """
    forward_edges = edges.withColumn("onward", F.lit(True))
    all_edges = forward_edges.unionByName(
        reverse_edges(edges).withColumn("onward", F.lit(False))
    )
    is_forward, label = F.col("onward"), F.col(LABEL)
    self_and_label = F.explode(F.array(NODE, LABEL)).alias(TARGET)
    min_label = F.min(_random_priority(LABEL, seed))[NODE].alias(LABEL)
    previous_label = F.max(F.when(F.col(SOURCE) == F.col(TARGET), label)).alias(
        "before"
    )

    state = get_nodes(edges).select(
        NODE, F.col(NODE).alias(LABEL), F.explode(F.lit([True, False])).alias("onward")
    )
    while True:
        lookups = all_edges.unionByName(
            state.select(is_forward, F.col(NODE).alias(SOURCE), self_and_label)
        )
        messages = lookups.join(
            state.withColumnRenamed(NODE, TARGET), ["onward", TARGET]
        )
        previous_state = state
        state, metrics = materialize_with_metrics(
            messages.groupBy(is_forward, F.col(SOURCE).alias(NODE)).agg(
                min_label, previous_label
            ),
            changed=F.count_if(label != F.col("before")),
        )
        release_scratch_tables(previous_state)
        if not metrics["changed"]:
            return state.groupBy(NODE).agg(
                F.max(F.when(is_forward, label)).alias("ahead"),
                F.max(F.when(~is_forward, label)).alias("behind"),
            )


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its strongly connected component.

    Most routes are bidirectional, so their endpoints are contracted first. In the remaining graph,
    a node with the same minimum reachable node forward and backward belongs to that node's
    component. Nodes that differ in either minimum are in different components, so the edges between
    them are dropped before the next iteration.
    """
    bidirectional_edges = edges.join(
        reverse_edges(edges), [SOURCE, TARGET], "left_semi"
    )
    labels = materialize(connected_components(nodes, bidirectional_edges))
    active_edges = _materialize_simple_edges(relabel_edges(edges, labels))
    seeds = count()
    while active_edges is not None:
        min_reachable = _find_min_reachable(active_edges, next(seeds))
        is_resolved = F.col("ahead") == F.col("behind")
        labels = remap_labels(
            labels, min_reachable.filter(is_resolved).withColumnRenamed("ahead", LABEL)
        )
        unresolved = min_reachable.filter(~is_resolved).select(
            NODE, F.struct("ahead", "behind").alias(LABEL)
        )
        active_edges = _materialize_simple_edges(
            filter_same_label_edges(active_edges, unresolved)
        )
    return labels


def find_service_areas(trips: DataFrame) -> DataFrame:
    """Return each station's connected component, with the component's size and trip count.

    Each component is identified by its minimum station id.
    """
    edges = build_route_edges(trips)
    labels = relabel_by_min_node(connected_components(get_nodes(edges), edges))
    departures = edges.groupBy(F.col(SOURCE).alias(NODE)).agg(
        F.sum(WEIGHT).alias(WEIGHT)
    )
    totals = (
        labels.join(departures, NODE, "left")
        .groupBy(LABEL)
        .agg(
            F.count("*").alias("component_size"), F.sum(WEIGHT).alias("component_trips")
        )
    )
    return labels.join(totals, LABEL).select(
        NODE, F.col(LABEL).alias("component_id"), "component_size", "component_trips"
    )


def find_circulation_groups(trips: DataFrame) -> DataFrame:
    """Return each station's strongly connected component, with its size and trips in and out."""
    edges = build_route_edges(trips)
    labels = relabel_by_min_node(strongly_connected_components(get_nodes(edges), edges))
    cross_edges = relabel_edges(edges, labels).filter(F.col(SOURCE) != F.col(TARGET))
    totals = labels.groupBy(LABEL).agg(F.count("*").alias("group_size"))
    for endpoint, count_col in ((SOURCE, "trips_out"), (TARGET, "trips_in")):
        flow = cross_edges.groupBy(F.col(endpoint).alias(LABEL)).agg(
            F.sum(WEIGHT).alias(count_col)
        )
        totals = totals.join(flow, LABEL, "left").fillna(0, [count_col])
    return labels.join(totals, LABEL).select(
        NODE, F.col(LABEL).alias("group_id"), "group_size", "trips_out", "trips_in"
    )
