"""Shortest paths and reachability on the route network."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.graph.network import (
    NODE,
    SOURCE,
    TARGET,
    iterate_until_converged,
    get_nodes,
    build_route_edges,
    self_loops,
)
from dockroutes.operators.durations import compute_route_duration_stats
from dockroutes.operators.ordered import OrderedGroups
from dockroutes.operators.ranking import DEFAULT_TOP_N, top_n_per_group
from dockroutes.storage.scratch import materialize

WORD_BITS = 64
BITSET_COLUMNS = tuple(f"word_{index}" for index in range(16))


def find_fastest_paths(trips: DataFrame, origin: str) -> DataFrame:
    """Return the fastest path's time and leg count from ``origin`` to each other reachable station.

    Uses Bellman-Ford with routes weighted by median duration. In each iteration, stations whose
    best path just improved propagate it to their neighbours. Ties are broken by fewest legs.
    """
    is_loop = F.col(SOURCE) == F.col(TARGET)
    routes = compute_route_duration_stats(trips.filter(~is_loop), shortest=1)
    routes = materialize(routes.select(SOURCE, TARGET, "median_seconds"))
    edges_with_loops = materialize(
        routes.unionByName(self_loops(get_nodes(routes), median_seconds=F.lit(0)))
    )
    path_cost = F.struct(
        (F.col("best.total_seconds") + F.col("median_seconds")).alias("total_seconds"),
        (F.col("best.leg_count") + (~is_loop).cast("long")).alias("leg_count"),
    )
    min_cost = F.min(path_cost).alias("best")
    improved = (~F.min(path_cost).eqNullSafe(F.min(F.when(is_loop, path_cost)))).alias(
        "improved"
    )

    def relax_edges(state: DataFrame) -> DataFrame:
        messages = edges_with_loops.join(
            state, (F.col(SOURCE) == F.col(NODE)) & (is_loop | F.col("improved"))
        )
        return messages.groupBy(F.col(TARGET).alias(NODE)).agg(min_cost, improved)

    zero = F.lit(0).cast("long")
    initial_state = edges_with_loops.filter(is_loop & (F.col(SOURCE) == origin)).select(
        F.col(SOURCE).alias(NODE),
        F.struct(zero.alias("total_seconds"), zero.alias("leg_count")).alias("best"),
        F.lit(True).alias("improved"),
    )
    final_state = iterate_until_converged(initial_state, relax_edges, F.col("improved"))
    return final_state.filter(F.col(NODE) != origin).select(NODE, "best.*")


def compute_top_route_reachability(
    trips: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Count the other stations each station reaches via top routes only, with mean and max legs.

    Runs a breadth-first search from all stations at once. Reachable sets are stored as bitsets, one
    row per block of 1,024 stations. Each iteration takes the bitwise OR over a station's top
    routes, so station pairs are never enumerated. Only rows that just changed are propagated, and
    blocks with no changes are pruned from the state.
    """
    edges = build_route_edges(trips)
    ordered_nodes = OrderedGroups.of(get_nodes(edges), [], [NODE])
    stations = materialize(ordered_nodes.with_row_number("bit").rows())
    is_loop = F.col(SOURCE) == F.col(TARGET)
    top_edges = (
        top_n_per_group(edges, [SOURCE], top_n).filter(~is_loop).select(SOURCE, TARGET)
    )
    edges_with_loops = materialize(top_edges.unionByName(self_loops(stations)))

    def get_previous(column: str) -> Column:
        return F.max(F.when(is_loop, F.col(column)))

    legs = F.max("legs") + 1
    newly_reached = sum(
        F.bit_count(F.bit_or(word)) for word in BITSET_COLUMNS
    ) - F.zeroifnull(get_previous("reached"))
    aggregations = [
        *(F.bit_or(word).alias(word) for word in BITSET_COLUMNS),
        (F.zeroifnull(get_previous("reached")) + newly_reached).alias("reached"),
        legs.alias("legs"),
        (F.zeroifnull(get_previous("total_legs")) + newly_reached * legs).alias(
            "total_legs"
        ),
        F.when(newly_reached > 0, legs)
        .otherwise(get_previous("max_legs"))
        .alias("max_legs"),
    ]
    is_active = F.col("max_legs") == F.col("legs")

    def propagate_bitsets(state: DataFrame) -> DataFrame:
        messages = edges_with_loops.join(
            state, (F.col(TARGET) == F.col(NODE)) & (is_loop | is_active)
        )
        return messages.groupBy(F.col(SOURCE).alias(NODE), "block").agg(*aggregations)

    converged_states = []

    def prune_converged_blocks(state: DataFrame) -> DataFrame:
        active_blocks = materialize(state.filter(is_active).select("block").distinct())
        converged_states.append(
            materialize(
                state.join(active_blocks, "block", "left_anti").drop(*BITSET_COLUMNS)
            )
        )
        return state.join(active_blocks, "block", "left_semi")

    word_index = F.floor(F.col("bit") / WORD_BITS)
    word_offset = word_index % len(BITSET_COLUMNS)
    bit_mask = F.expr(f"shiftleft(1L, int(bit % {WORD_BITS}))")
    initial_state = stations.select(
        NODE,
        F.floor(word_index / len(BITSET_COLUMNS)).alias("block"),
        *(
            F.when(word_offset == index, bit_mask).otherwise(0).alias(word)
            for index, word in enumerate(BITSET_COLUMNS)
        ),
        F.lit(1).cast("long").alias("reached"),
        *(
            F.lit(0).cast("long").alias(name)
            for name in ("legs", "total_legs", "max_legs")
        ),
    )
    final_state = iterate_until_converged(
        initial_state, propagate_bitsets, is_active, thin_out=prune_converged_blocks
    ).drop(*BITSET_COLUMNS)
    reach_count = F.sum("reached") - 1
    return (
        reduce(DataFrame.unionByName, converged_states, final_state)
        .groupBy(NODE)
        .agg(
            reach_count.alias("reach_count"),
            F.try_divide(F.sum("total_legs"), reach_count).alias("mean_legs"),
            F.nullifzero(F.max("max_legs")).alias("max_legs"),
        )
    )
