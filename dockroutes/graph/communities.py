"""Community detection: cluster stations into riding zones that most trips stay within.

This is a parallel variant of Louvain modularity optimization (Blondel et al., 2008). Simultaneous
moves can cancel out, so each iteration moves only a sample of the nodes and is accepted only if
modularity increases. Sampling uses fixed hashes, so the result is deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.graph.components import connected_components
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
    self_loops,
    filter_same_label_edges,
)
from dockroutes.operators.counts import rollup_counts
from dockroutes.storage.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

MOVE_FRACTION = 0.7
# Modularity changes below this are floating-point noise.
GAIN_EPSILON = 1e-12


@dataclass(frozen=True)
class _CommunityAssignment:
    """Nodes with their zone label, ``degree``, best candidate zone and its modularity ``gain``."""

    nodes: DataFrame
    # Modularity, up to a constant offset per level.
    quality: float
    total_gain: float
    keenest_node: str | None


@dataclass(frozen=True)
class _GraphLevel:
    """One Louvain level: a graph of stations or zones with bidirectional edges and self-loops."""

    links: DataFrame
    total_weight: float
    min_gain: float

    def degrees(self) -> DataFrame:
        """Return the weighted degree of each node."""
        return self.links.groupBy(F.col(SOURCE).alias(NODE)).agg(
            F.sum(WEIGHT).alias("degree")
        )

    def coarsened(self, zones: DataFrame) -> _GraphLevel:
        """Build the next level by contracting each zone into a single node."""
        edges = materialize(
            rollup_counts(relabel_edges(self.links, zones), SOURCE, TARGET)
        )
        return _GraphLevel(edges, self.total_weight, self.min_gain)

    def assess(self, nodes: DataFrame) -> _CommunityAssignment:
        """Score each node against its current and neighbouring zones to find its best move."""
        degree = F.col("degree")
        volume = F.col("volume")
        is_current = F.col("zone") == F.col(LABEL)
        zones = nodes.select(F.col(NODE).alias(TARGET), F.col(LABEL).alias("zone"))
        volumes = nodes.groupBy(F.col(LABEL).alias("zone")).agg(
            F.sum(degree).alias("volume")
        )
        non_loop_weight = F.when(
            F.col(SOURCE) != F.col(TARGET), F.col(WEIGHT)
        ).otherwise(0)
        volume_fraction = (
            volume - F.when(is_current, degree).otherwise(0)
        ) / self.total_weight
        score = (F.col(WEIGHT) - degree * volume_fraction) / self.total_weight
        current_score = F.max(F.when(is_current, score))
        best_move = F.max(
            F.when(~is_current, F.struct(score.alias("fit"), "zone", volume))
        )
        scored_nodes = (
            self.links.join(zones, TARGET)
            .repartition(SOURCE)
            .groupBy(F.col(SOURCE).alias(NODE), "zone")
            .agg(F.sum(non_loop_weight).alias(WEIGHT))
            .join(volumes, "zone")
            .join(nodes, NODE)
            .groupBy(NODE, LABEL, degree)
            .agg(
                current_score.alias("fit"),
                best_move.alias("wanted"),
                F.greatest(2 * (best_move["fit"] - current_score), F.lit(0.0)).alias(
                    "gain"
                ),
            )
        )
        materialized, metrics = materialize_with_metrics(
            scored_nodes,
            quality=F.zeroifnull(F.sum("fit")),
            total_gain=F.zeroifnull(F.sum("gain")),
            keenest_node=F.max(F.struct("gain", NODE))[NODE],
        )
        return _CommunityAssignment(materialized, **metrics)

    def improve(
        self,
        assignment: _CommunityAssignment,
        initial_move_filter: Column | None = None,
    ) -> DataFrame:
        """Move nodes between zones until the total remaining gain is below ``min_gain``.

        A rejected iteration is retried with half the move fraction. Retries always include the
        highest-gain node, and moving it alone always increases modularity, so they terminate.
        """
        move_fraction = MOVE_FRACTION
        for attempt in count():
            if assignment.total_gain < self.min_gain:
                break
            random_value = F.xxhash64(F.lit(attempt), NODE) / 2.0**64 + 0.5
            move_filter = (random_value < move_fraction) | (
                F.col(NODE) == assignment.keenest_node
            )
            if attempt == 0 and initial_move_filter is not None:
                move_filter = initial_move_filter
            new_zone = F.when(
                move_filter & (F.col("gain") > GAIN_EPSILON), F.col("wanted.zone")
            )
            label = F.coalesce(new_zone, LABEL).alias(LABEL)
            candidate = self.assess(assignment.nodes.select(NODE, "degree", label))
            if candidate.quality > assignment.quality + GAIN_EPSILON:
                release_scratch_tables(assignment.nodes)
                assignment = candidate
                move_fraction = min(1.5 * move_fraction, MOVE_FRACTION)
            else:
                release_scratch_tables(candidate.nodes)
                move_fraction /= 2
        return assignment.nodes


def _prefers_higher_degree_zone() -> Column:
    """Check whether a node's best move is to a higher-degree zone, breaking ties by hash.

    While all zones are singletons, allowing only these moves stops two nodes from swapping labels.
    """
    candidate_priority = F.array("wanted.volume", F.xxhash64("wanted.zone"))
    return candidate_priority > F.array("degree", F.xxhash64(NODE))


def detect_riding_zones(trips: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Return each station's zone and its trip count to and from other stations.

    Zones are merged until the total remaining modularity gain is below ``min_gain``. A final
    refinement then moves individual stations and splits disconnected zones, which can only increase
    modularity. Each zone is identified by its minimum station id.
    """
    if min_gain <= 0:
        raise ValueError(f"The least gain must be above 0, not {min_gain}")
    edges = build_route_edges(trips.filter(F.col(SOURCE) != F.col(TARGET)))
    loops = self_loops(get_nodes(edges), **{WEIGHT: F.lit(0)})
    undirected = rollup_counts(
        edges.unionByName(reverse_edges(edges)).unionByName(loops), SOURCE, TARGET
    )
    base_edges, metrics = materialize_with_metrics(
        undirected, total_weight=F.sum(WEIGHT)
    )
    level = base_level = _GraphLevel(
        base_edges, float(metrics["total_weight"] or 1), min_gain
    )

    degrees = base_level.degrees()
    labels = degrees.select(NODE, F.col(NODE).alias(LABEL))
    while True:
        singletons = level.assess(level.degrees().withColumn(LABEL, F.col(NODE)))
        if singletons.total_gain < min_gain:
            break
        zones = level.improve(singletons, _prefers_higher_degree_zone())
        stale_tables = (
            [labels, zones] if level is base_level else [labels, zones, level.links]
        )
        labels = materialize(remap_labels(labels, zones))
        level = level.coarsened(zones)
        release_scratch_tables(*stale_tables)
    labels = base_level.improve(
        base_level.assess(materialize(degrees.join(labels, NODE)))
    )

    components = connected_components(
        labels, materialize(filter_same_label_edges(edges, labels))
    )
    return (
        relabel_by_min_node(components)
        .join(degrees, NODE)
        .select(
            NODE, F.col("degree").alias("trip_count"), F.col(LABEL).alias("zone_id")
        )
    )
