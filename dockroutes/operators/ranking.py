"""Rank rows by trip count. Ties are broken by ascending ID, so rankings are deterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockroutes.operators.ordered import OrderedGroups
from dockroutes.schemas import ROUTE

DEFAULT_TOP_N = 10


def count_desc_sort_keys(ties: Sequence[str] = ROUTE) -> list[Column]:
    """Return ascending sort keys: negated ``trip_count``, then ``ties``. Also valid in a struct."""
    return [-F.col("trip_count"), *map(F.col, ties)]


def sort_by_count(counts: DataFrame, ties: Sequence[str] = ROUTE) -> DataFrame:
    """Sort by ``trip_count`` descending, using the ``ties`` columns as tiebreakers."""
    return counts.orderBy(*count_desc_sort_keys(ties))


def validate_length(length: int) -> int:
    """Return ``length``, raising ``ValueError`` if it is less than 1."""
    if length < 1:
        raise ValueError(f"A list length must be at least 1, not {length}")
    return length


def first_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    length: int,
    name: str,
) -> DataFrame:
    """Return the first ``length`` rows per group by ``order_by``, numbered in column ``name``.

    Spark applies the per-group limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    top_rows = df.withColumn(name, row_number).filter(
        F.col(name) <= validate_length(length)
    )
    return top_rows.withColumn(name, F.col(name).cast("long"))


def top_n_per_group(
    counts: DataFrame,
    group: Sequence[str],
    length: int = DEFAULT_TOP_N,
    ties: Sequence[str] = ROUTE,
    name: str = "route_rank",
) -> DataFrame:
    """Return the top ``length`` rows per group, ranked by trip count."""
    return first_n_per_group(counts, group, count_desc_sort_keys(ties), length, name)


def top_overall(
    counts: DataFrame,
    length: int = DEFAULT_TOP_N,
    ties: Sequence[str] = ROUTE,
    name: str = "route_rank",
) -> DataFrame:
    """Return the top ``length`` rows, ranked by trip count. Each task emits only its local top N."""
    top_rows = sort_by_count(counts, ties).limit(validate_length(length))
    return top_n_per_group(top_rows, [], length, ties, name)


def rank_per_station(
    route_counts: DataFrame, station: str, name: str = "route_rank"
) -> DataFrame:
    """Rank all routes per station. Even a busy station has only one row per opposite station."""
    rank_window = Window.partitionBy(station).orderBy(*count_desc_sort_keys())
    return route_counts.withColumn(name, F.row_number().over(rank_window).cast("long"))


def rank_routes(
    route_counts: DataFrame, group: Sequence[str] = (), name: str = "route_rank"
) -> DataFrame:
    """Rank all routes, globally or within groups that may each contain every route in the network."""
    return (
        OrderedGroups.of(route_counts, group, count_desc_sort_keys())
        .with_row_number(name)
        .rows()
    )
