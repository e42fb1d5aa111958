"""Connected components of a graph whose nodes are hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockroutes.storage.scratch import materialize, materialize_with_metrics


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.toDF(column, "onward")
    remapped = df.join(lookup, column, "left").withColumn(
        column, F.coalesce("onward", column)
    )
    return remapped.select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its component's minimum node, ``least``.

    Each node is contracted into its leader, the minimum of itself and its neighbours, and the
    contracted graph is processed recursively until no edges remain. Hashes are randomly ordered, so
    even long chains shrink by a constant factor per iteration. A star graph centred on its minimum
    node converges in one iteration.
    """
    edges = edges.toDF("one", "other")
    incident_edges = edges.select(
        F.explode(F.array("one", "other")).alias("node"), "one", "other"
    )
    leaders, metrics = materialize_with_metrics(
        incident_edges.groupBy("node").agg(
            F.min(F.least("one", "other")).alias("least"),
            F.max(F.least("one", "other")).alias("rival"),
        ),
        undecided=F.count_if(F.col("least") != F.col("rival")),
    )
    leaders = leaders.drop("rival")
    if not metrics["undecided"]:
        return leaders
    contracted = _replace_with_leaders(
        _replace_with_leaders(edges, "one", leaders), "other", leaders
    )
    remaining_edges = materialize(
        contracted.filter(F.col("one") != F.col("other")).distinct()
    )
    return materialize(
        _replace_with_leaders(leaders, "least", connected_components(remaining_edges))
    )
