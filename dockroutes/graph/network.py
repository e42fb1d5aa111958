"""Node and edge DataFrames for the route network, and a shared loop for iterative algorithms.

Trips are aggregated to one weighted edge per route up front, so the cost of an iteration scales
with the size of the graph, not the number of trips. The graph is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockroutes.operators.counts import count_routes
from dockroutes.schemas import END, START
from dockroutes.storage.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

NODE, LABEL = "station_id", "label"
SOURCE, TARGET, WEIGHT = START, END, "trip_count"

MAX_STEPS_PER_CHECK = 12


def build_route_edges(trips: DataFrame) -> DataFrame:
    """Build one edge per route, weighted by trip count and materialized for reuse."""
    return materialize(count_routes(trips))


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct source and target nodes of the edges."""
    return edges.select(F.explode(F.array(SOURCE, TARGET)).alias(NODE)).distinct()


def self_loops(nodes: DataFrame, **columns: Column) -> DataFrame:
    """Create a self-loop per node, so each node receives its previous value as a message."""
    return nodes.select(
        F.col(NODE).alias(SOURCE), F.col(NODE).alias(TARGET)
    ).withColumns(columns)


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the source and target of every edge."""
    return edges.withColumns({SOURCE: F.col(TARGET), TARGET: F.col(SOURCE)})


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, contracting nodes that share a label."""
    for endpoint in (SOURCE, TARGET):
        labelled = edges.join(
            labels.select(F.col(NODE).alias(endpoint), LABEL), endpoint
        )
        edges = labelled.withColumn(endpoint, F.col(LABEL)).select(*edges.columns)
    return edges


def filter_same_label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep only edges whose endpoints have the same label."""
    sources, targets = (
        labels.select(F.col(NODE).alias(endpoint), LABEL)
        for endpoint in (SOURCE, TARGET)
    )
    internal_edges = edges.join(sources, SOURCE).join(
        targets, [TARGET, LABEL], "left_semi"
    )
    return internal_edges.select(*edges.columns)


def remap_labels(nodes: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map each node's label through ``mapping``, leaving unmatched labels unchanged."""
    lookup = mapping.select(F.col(NODE).alias(LABEL), F.col(LABEL).alias("onward"))
    joined = nodes.join(lookup, LABEL, "left")
    return joined.select(NODE, F.coalesce("onward", LABEL).alias(LABEL))


def relabel_by_min_node(labels: DataFrame) -> DataFrame:
    """Relabel each group with its minimum node id."""
    labels = materialize(labels)
    min_nodes = labels.groupBy(F.col(LABEL).alias("group")).agg(
        F.min(NODE).alias(LABEL)
    )
    return materialize(remap_labels(labels, min_nodes.withColumnRenamed("group", NODE)))


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_active: Column,
    first_check: int = 6,
    thin_out: Callable[[DataFrame], DataFrame] = lambda state: state,
) -> DataFrame:
    """Apply ``step`` until no row matches ``is_active``, with no iteration limit.

    Several steps run as one job, after which the state is materialized and the previous checkpoint
    is released. This truncates the lineage, so losing an executor recomputes at most those steps.
    ``thin_out`` may then prune converged rows. ``step`` must be safe to apply to a converged state.
    """
    num_steps, stale_tables = first_check, []
    while True:
        for _ in range(num_steps):
            state = step(state)
        checkpoint, metrics = materialize_with_metrics(
            state, unsettled=F.count_if(is_active)
        )
        release_scratch_tables(*stale_tables)
        if not metrics["unsettled"]:
            return checkpoint
        state = thin_out(checkpoint)
        stale_tables = [checkpoint]
        num_steps = min(num_steps + 1, MAX_STEPS_PER_CHECK)
