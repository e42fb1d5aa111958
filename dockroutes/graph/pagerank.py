"""Rank stations with PageRank on the route network, weighted by trip count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockroutes.graph.network import (
    NODE,
    SOURCE,
    TARGET,
    WEIGHT,
    iterate_until_converged,
    get_nodes,
    build_route_edges,
    self_loops,
)
from dockroutes.storage.scratch import materialize


def pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each station's PageRank score within a relative error of ``tolerance``.

    The iteration solves ``visits = 1 + damping * inflow(visits)``. A random walk restarts from a
    dangling node as it does from any other, so normalizing the visits to sum to 1 accounts for
    dangling nodes. Once no value changes by more than ``e``, each is within a factor of ``1 +/- e``
    of the solution, which bounds the error.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must be at least 0 and below 1, and the tolerance above 0"
        )
    edges = build_route_edges(trips)
    out_degrees = edges.groupBy(SOURCE).agg(F.sum(WEIGHT).alias("leaving"))
    transitions = edges.join(out_degrees, SOURCE).select(
        SOURCE, TARGET, (damping * F.col(WEIGHT) / F.col("leaving")).alias("share")
    )
    edges_with_loops = materialize(
        transitions.unionByName(self_loops(get_nodes(edges)), allowMissingColumns=True)
    )
    is_loop = F.col("share").isNull()
    visits = F.col("visits")
    updated_visits = (1 + F.zeroifnull(F.sum(F.col("share") * visits))).alias("visits")
    previous_visits = F.max(F.when(is_loop, visits)).alias("before")

    def update_ranks(state: DataFrame) -> DataFrame:
        messages = edges_with_loops.join(state, F.col(SOURCE) == F.col(NODE))
        return messages.groupBy(F.col(TARGET).alias(NODE)).agg(
            updated_visits, previous_visits
        )

    stations = edges_with_loops.filter(is_loop).select(F.col(SOURCE).alias(NODE))
    initial_ranks = stations.withColumn("visits", F.lit(1 / (1 - damping)))
    is_active = F.abs(visits - F.col("before")) > tolerance / (2 + tolerance)
    ranks = iterate_until_converged(
        initial_ranks, update_ranks, is_active, first_check=10
    )
    return ranks.select(
        NODE, (visits / ranks.agg(F.sum(visits)).scalar()).alias("score")
    )
